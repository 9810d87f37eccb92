"""Column expressions shared by the jobs. None of them depends on the session's time zone."""
