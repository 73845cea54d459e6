"""NumPy routines that Spark tasks apply to one Arrow batch at a time."""
