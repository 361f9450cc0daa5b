"""Training, tuning and comparison of accident severity models."""
