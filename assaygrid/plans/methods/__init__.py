"""Summary statistics and comparisons by cooking method."""
