"""Storage-agnostic DataFrame operators. Jobs and plans handle paths and I/O."""
