"""Moving points to and from remote HTTP time-series stores from the
executors, and summarizing what was sent."""
