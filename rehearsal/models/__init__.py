"""Models trained on the log and on previous runs."""
