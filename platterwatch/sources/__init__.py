"""Readers and writers for input CSV files, stored tables and document collections."""
