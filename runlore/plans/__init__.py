"""Batch jobs that validate their inputs, write their results and verify the output."""
