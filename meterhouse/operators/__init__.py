"""Generic, skew-tolerant DataFrame algorithms. None sends all rows for a key to a single task."""
