"""Rating models: splitting, tuning, scoring and evaluation."""
