"""Tests, validation checkpoints, quality gates and profiling for the trip data."""
