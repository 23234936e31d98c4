"""Text corpus preparation for language model training: filtering, deduplication, archiving, packing and sharding."""
