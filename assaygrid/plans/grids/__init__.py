"""Validation, type casting and scoring of cell grids extracted upstream."""
