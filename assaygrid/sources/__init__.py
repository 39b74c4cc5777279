"""Readers and writers for Parquet tables, Word documents, JSON records and job output folders."""
