"""Readers and writers for tables, delimited files and chunked exports."""
