"""Text corpus preparation for LLM training: filtering, deduplication, packing and sharding."""
