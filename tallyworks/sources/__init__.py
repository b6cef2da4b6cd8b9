"""Readers and writers for tables, delimited text, archives and job outputs."""
