"""Column expressions shared by all jobs: timestamps, numbers and request paths."""
