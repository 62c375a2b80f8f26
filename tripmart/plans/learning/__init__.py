"""Data quality checks whose expectations are learned from trip data rather than defined manually."""
