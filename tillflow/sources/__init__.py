"""Readers for the platform's tables, landed CSV files and event records."""
