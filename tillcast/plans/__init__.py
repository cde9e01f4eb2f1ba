"""Batch jobs that compose operators and models and write their output to the given paths."""
