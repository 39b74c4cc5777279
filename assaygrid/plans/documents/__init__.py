"""Conversion of Word documents to typed tables and published JSON."""
