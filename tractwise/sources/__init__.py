"""Readers for incoming files and tables, and writers for results."""
