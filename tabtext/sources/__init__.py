"""Readers for stored tables and landed text files."""
