"""Imputation, prediction and clustering models for the measurement store."""
