"""A PySpark data warehouse for taxi trips: ingestion, modeling, validation, lineage and serving."""

__version__ = "0.1.0"
