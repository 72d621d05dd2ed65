"""Readers for delivered CSV files and stored tables."""
