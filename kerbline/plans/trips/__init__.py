"""Trips built by pairing pickup and drop-off events."""
