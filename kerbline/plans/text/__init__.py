"""Word counts and word trends."""
