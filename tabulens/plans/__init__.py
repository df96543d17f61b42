"""Predefined jobs. Each takes a SparkSession and a data directory, and returns its main DataFrame.

Jobs that also write tables accept an `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Modules ending in _sql contain the equivalent DuckDB SQL queries.
"""
