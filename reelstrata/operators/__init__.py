"""Domain-agnostic, skew-tolerant DataFrame operators. None collects all the rows for a key in a single task."""
