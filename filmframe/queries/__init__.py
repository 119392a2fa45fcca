"""Predefined queries. Each takes a SparkSession and the input table directory and returns a DataFrame.

Queries that write tables also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent DuckDB SQL to validate the
results independently.
"""
