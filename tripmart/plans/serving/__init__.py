"""Serving-layer datasets for dashboards, alerts and reports."""
