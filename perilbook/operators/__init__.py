"""Generic DataFrame operators with no hazard-specific logic.

Each is designed to handle data skew, so a hot key does not end up in a single task.
"""
