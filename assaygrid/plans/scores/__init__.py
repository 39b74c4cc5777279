"""Sums, percentiles, z-scores and profiles of the measurement store."""
