"""Readers for tables, ride files, text and feeds, all with explicit schemas."""
