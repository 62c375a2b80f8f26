"""Ingest source files into lake tables and apply corrections."""
