"""Personal data handling: exclusion from shared tables, retention, and erasure on request."""
