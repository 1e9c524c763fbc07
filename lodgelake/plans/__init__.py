"""Whole jobs.  Each function takes a SparkSession and the folder holding the
``listings``, ``reviews`` and ``neighbourhoods`` Parquet tables, runs one job over the
whole tables and returns its result as a DataFrame."""
