"""Batch jobs that combine operators with stored tables, one package per subject area.

Each package has a ``queries`` module whose functions take ``(spark, data_dir)``, run one job on a directory
of input tables in a scratch warehouse, and return its result. The ``.sql`` file of the same name is an
independent reference implementation used by the tests.
"""
