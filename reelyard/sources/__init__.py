"""Readers for the source tables and for delivered JSON and CSV files."""
