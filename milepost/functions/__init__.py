"""Column expressions for wall-clock time, distance and speed, fines, and report messages."""
