"""Predefined queries over a dataset folder. Each is a function of ``(spark, data_dir)``.

The folder contains the tables described in :mod:`priceloupe.sources.dataset`. Queries that run a
file-based or streaming job first write or replay those tables as files on shared storage.
"""
