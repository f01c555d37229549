"""Hotspot detection from per-cell counts in sliding windows."""
