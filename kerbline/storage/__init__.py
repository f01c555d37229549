"""Cluster file system paths, scratch storage and tables with atomic commits."""
