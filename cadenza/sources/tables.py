"""Reading the input tables.

Each table is a Parquet dataset ``<root>/<name>.parquet``.  Reading through
the DataFrame API keeps predicate pushdown and column pruning, so a job that
needs two columns of the listen log reads only those two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))
