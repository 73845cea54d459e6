"""Models trained on the library. Spark aggregates their statistics; only those are collected."""
