"""Jobs that read and update stored tables. Each is safe to rerun after a failure and reports its results."""
