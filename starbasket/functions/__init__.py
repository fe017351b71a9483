"""Shared column expressions for parsing words, years and categories and for formatting itemset labels."""
