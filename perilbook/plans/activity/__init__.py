"""The rollup of all three hazards by state and day, and the reports derived from it."""
