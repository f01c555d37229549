"""Table, file and console sinks for batch and streaming jobs."""
