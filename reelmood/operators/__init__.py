"""DataFrame transformations that turn responses and records into summaries."""
