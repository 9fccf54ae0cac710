"""Sentiment models and the common interface that jobs use to apply them."""
