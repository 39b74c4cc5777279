"""User-facing search, sorting and pagination."""
