"""Compute cost reporting for these jobs."""
