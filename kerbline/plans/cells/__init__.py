"""Mapping of events to grid cells, and demand reports per cell and area."""
