"""Structured Streaming jobs.

Each job is a class that keeps its checkpoints and output tables in one directory; restarting it on
that directory resumes from the last checkpoint. Late data is never dropped, so there are no
watermarks and state grows with the number of distinct keys. Use the RocksDB state store to hold it.
"""
