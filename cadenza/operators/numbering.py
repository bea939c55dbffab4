"""Dense global numbering of rows in a total order, without a single-partition window.

A plain ``row_number()`` over an unpartitioned window moves every row into one
task.  Instead the rows are range-partitioned on the sort key (Spark samples
the key to pick balanced boundaries), sorted within each partition and tagged
with ``monotonically_increasing_id``, whose upper bits hold the partition
index and lower bits the position inside the partition.  The only global
information needed is the row count of each partition: a table with one row
per partition, small and bounded by the partition count.

Spark samples the boundaries anew whenever it plans the partitioning again, so
the tagged rows are checkpointed before the two uses: whatever happens to caches
and executors, both see the same partitions and the numbers stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.session import shared_dir

_TAG = "_cadenza_row_tag"
_LOW_BITS = (1 << 33) - 1


def number_rows(
    df: DataFrame,
    order: list[Column],
    out_col: str,
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = start, start+1, ... following ``order``.

    ``order`` must be a total order (end it with a unique column) for the
    numbers to be repeatable.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_TAG, F.monotonically_increasing_id())
        .checkpoint()
    )
    part = F.shiftright(F.col(_TAG), 33)
    sizes = sorted(
        (r["p"], r["n"])
        for r in tagged.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets: list[int] = []
    running = 0
    by_part = dict(sizes)
    top = max(by_part) if by_part else -1
    for p in range(top + 1):
        offsets.append(running)
        running += by_part.get(p, 0)
    if not offsets:
        offsets = [0]
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), (part + 1).cast("int"))
    numbered = tagged.withColumn(
        out_col, offset + F.col(_TAG).bitwiseAND(F.lit(_LOW_BITS)) + F.lit(start)
    )
    return numbered.drop(_TAG)
