"""Models trained on historical hazard data."""
