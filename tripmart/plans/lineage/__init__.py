"""Job, dataset and column lineage, and root cause analysis for data quality failures."""
