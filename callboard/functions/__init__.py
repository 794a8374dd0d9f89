"""Column expressions for text, timestamp strings, wall-clock times, poll schedules and noise rules."""
