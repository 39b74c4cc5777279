"""Writing, reading, pooling and auditing published JSON."""
