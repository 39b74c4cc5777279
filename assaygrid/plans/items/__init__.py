"""Agreement between studies that measured the same item."""
