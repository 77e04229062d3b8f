"""Readers for stored tables, CSV files and saved API responses, and writers for results."""
