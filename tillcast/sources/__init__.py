"""Readers and writers for input tables, export files, stored tables and prediction files."""
