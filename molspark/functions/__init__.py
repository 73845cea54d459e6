"""Shuffle-free column functions. Null or invalid input returns null."""
