"""Scheduled jobs that populate the warehouse layers.

Every job can be interrupted at any point and safely restarted.
"""
