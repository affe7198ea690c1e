"""Idempotent batch jobs. Each takes its folders and tables as arguments."""
