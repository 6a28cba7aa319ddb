"""Warehouse readers, and writers for tables, extracts and intermediate results."""
