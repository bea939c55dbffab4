"""Bounded samples of labelled rows to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Parts that rows of one label are first cut in, so that no task sorts them all.
PARTS = 64


def even_sample(labelled: DataFrame, label: str, rows: int, id_col: str = "id") -> DataFrame:
    """At most ``rows`` rows, as even over the labels as they allow, and the same ones every time."""
    order = F.xxhash64(id_col)
    turn = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(order, id_col))
    # The first rows of a label are among the first of their parts.
    parts = labelled.withColumn("_part", F.pmod(order, F.lit(PARTS)))
    first = parts.withColumn("_turn", turn(label, "_part")).where(F.col("_turn") <= rows)
    return first.withColumn("_turn", turn(label)).where(F.col("_turn") <= rows).orderBy("_turn", label).limit(rows).drop("_turn", "_part")
