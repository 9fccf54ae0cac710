"""Batch jobs that take DataFrames and write to a store or a landing table."""
