"""Text operators for training-data pipelines: filtering, deduplication, tokenization and packing."""
