"""Readers and writers for tables, raw input, extracts, reports and state stores."""
