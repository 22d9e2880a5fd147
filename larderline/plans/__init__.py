"""Batch jobs and reports, organized by domain.

Each module has two kinds of public function. Transformations and jobs take DataFrames, directories
and a ``Warehouse``. Queries take ``(spark, data_dir)`` and run them on a directory of raw tables.
Queries that write tables also take a target ``warehouse``, defaulting to a scratch namespace.

Given an ``upstream`` warehouse, an analysis reads the clean or silver tables stored there instead
of recomputing them from the raw tables.
"""
