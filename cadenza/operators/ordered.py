"""Values carried along a per-key order, safe for hot keys.

Many jobs need, for each row, something about the rows before it in the same
key's order: the last stored recommendation before a request, the previous
listen's time, the latest event time seen so far.  A window partitioned by the
key alone puts a hot key (one user may send a tenth of all events) into a
single task.  Here the order is cut into buckets (a column that never
decreases along the order, such as a seq range or an hour):

1. a window partitioned by (key, bucket) computes the value inside each bucket;
2. one summary row per (key, bucket) holds the bucket's own result;
3. a window over the summary rows of a key carries results across buckets;
4. the carried value is joined back by (key, bucket).

The summary has at most one row per (key, bucket), so even the hottest key is
spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def seq_range(df: DataFrame, col: str = "seq") -> tuple[int, int]:
    """Smallest and largest value of an order column (pass a cheap source, such as the raw log)."""
    bounds = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    lo = bounds["lo"] if bounds and bounds["lo"] is not None else 0
    hi = bounds["hi"] if bounds and bounds["hi"] is not None else 0
    return int(lo), int(hi)


def seq_buckets(df: DataFrame, col: str, n_buckets: int = 1024, bounds: tuple[int, int] | None = None) -> Column:
    """A bucket column over equal-width ranges of a numeric order column.

    ``bounds`` only balances the buckets: values outside it still get
    buckets in order.  Without it the range is computed from ``df``, which
    costs a pass over ``df``.
    """
    lo, hi = bounds if bounds is not None else seq_range(df, col)
    width = max(1, (hi - lo) // n_buckets + 1)
    return F.floor((F.col(col) - F.lit(lo)) / F.lit(width)).cast("bigint")


def carry(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: str,
    value: Column,
    out_col: str,
    how: str = "last",
    inclusive: bool = False,
    reverse: bool = False,
) -> DataFrame:
    """Add ``out_col``: an aggregate of ``value`` over the earlier rows of the same key.

    ``how='last'`` gives the value of the latest earlier row where it is not
    NULL (wrap a value in a struct to carry NULLs); ``how='max'`` gives the
    largest.  ``inclusive`` counts the row itself as earlier.  ``reverse``
    walks the order backwards (the next rows instead of the previous ones).
    ``order`` columns must be ascending in the intended order and ``bucket``
    must never decrease along it.
    """
    o_cols = [F.col(c).desc() if reverse else F.col(c).asc() for c in order]
    b_col = F.col(bucket).desc() if reverse else F.col(bucket).asc()
    frame_end = 0 if inclusive else -1
    val = "_carry_value"
    # Persisted: the window and the bucket summary both read it, and the two
    # branches are optimized apart, so without it the input is computed twice.
    staged = df.withColumn(val, value).persist(StorageLevel.MEMORY_AND_DISK)
    w_local = Window.partitionBy(*keys, bucket).orderBy(*o_cols).rowsBetween(Window.unboundedPreceding, frame_end)
    if how == "last":
        local = F.last(val, ignorenulls=True).over(w_local)
        ordering = F.struct(*[F.col(c) for c in order])
        bucket_result = (
            F.max_by(val, F.when(F.col(val).isNotNull(), ordering))
            if not reverse
            else F.min_by(val, F.when(F.col(val).isNotNull(), ordering))
        )
    elif how == "max":
        local = F.max(val).over(w_local)
        bucket_result = F.max(val)
    else:
        raise ValueError(f"unknown carry aggregate {how!r}")
    # The summary is taken from the windowed rows, which are already partitioned
    # by (key, bucket): the input is computed once and no extra shuffle is needed.
    local_df = staged.withColumn("_local", local)
    summary = local_df.groupBy(*keys, bucket).agg(bucket_result.alias("_bucket_value"))
    w_buckets = Window.partitionBy(*keys).orderBy(b_col).rowsBetween(Window.unboundedPreceding, -1)
    if how == "last":
        carried = F.last("_bucket_value", ignorenulls=True).over(w_buckets)
    else:
        carried = F.max("_bucket_value").over(w_buckets)
    summary = summary.select(*keys, bucket, carried.alias("_carried"))
    joined = local_df.join(summary, on=[*keys, bucket], how="left")
    combined = (
        F.coalesce(F.col("_local"), F.col("_carried"))
        if how == "last"
        else F.greatest(F.col("_local"), F.col("_carried"))
    )
    return joined.withColumn(out_col, combined).drop(val, "_local", "_carried")
