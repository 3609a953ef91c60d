"""Schemas, cleaning rules and health monitoring for the polled feeds."""
