"""Readers for the input tables and text files."""
