"""Readers for tables and CSV files, and writers for job outputs."""
