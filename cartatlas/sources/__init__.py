"""Readers for the shop's tables, purchase files and geography files."""
