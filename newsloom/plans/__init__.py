"""Restartable batch jobs that chain operators and store their results."""
