"""Network analysis of ride flows between cells."""
