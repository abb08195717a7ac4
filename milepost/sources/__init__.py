"""Readers and writers for input tables, load scripts, delimited text and versioned output."""
