"""Jobs that generate and analyze embeddings of item names."""
