"""Readers for landed source files and writers for published tables."""
