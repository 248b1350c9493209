"""Predefined queries over a directory of the standard tables.

Each query takes a SparkSession and the data directory, and returns a DataFrame. Queries that write
output also take an ``output_dir``, which defaults to scratch space that is removed when the
application exits. Queries for a single project or period take a ``scope``, ``project`` or
``top_list``; their docstrings describe the defaults.
"""
