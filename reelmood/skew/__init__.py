"""Generic DataFrame operations that stay parallel under heavy key skew."""
