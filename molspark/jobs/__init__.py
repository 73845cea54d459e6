"""Jobs that read and write persisted data. Each is safe to rerun after an interruption."""
