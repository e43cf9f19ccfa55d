"""Predefined queries over a snapshot of the input tables.

Each query takes a SparkSession and ``sf_dir``, the snapshot directory, and returns a DataFrame. Queries
that modify tables first copy them to a new directory under ``spark.checkpoint.dir``, so the snapshot is
never modified. The ``.sql`` file next to a query defines its expected result in DuckDB SQL.
"""
