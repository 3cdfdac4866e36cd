"""Column expressions over paths, log file names and size ratios."""
