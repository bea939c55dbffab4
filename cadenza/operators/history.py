"""Bounded listening histories: newest first, repeats kept, at most ``limit`` entries.

Per-user top-``limit`` uses ``row_number() <= limit``, which Spark plans as a
group limit applied before and after the shuffle, so a hot user contributes at
most ``limit`` rows per task to the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.ordered import carry, seq_buckets, seq_range

HISTORY_LIMIT = 100


def _ordered_tracks(rows: DataFrame, key: list[str], order_col: str, out_col: str) -> DataFrame:
    """Collect track_id per key, newest (largest ``order_col``) first."""
    return rows.groupBy(*key).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct(order_col, "track_id")), asc=False),
            lambda x: x["track_id"],
        ).alias(out_col)
    )


def recent_history(listens: DataFrame, limit: int = HISTORY_LIMIT) -> DataFrame:
    w = Window.partitionBy("user_id").orderBy(F.col("seq").desc())
    top = listens.select("user_id", "seq", "track_id").withColumn("_r", F.row_number().over(w)).filter(
        F.col("_r") <= limit
    )
    return _ordered_tracks(top, ["user_id"], "seq", "history")


def merge_history(listens: DataFrame, stored: DataFrame, limit: int = HISTORY_LIMIT) -> DataFrame:
    """New listens (newest first) in front of each stored list, cut to ``limit``.

    Users without new listens keep their stored list unchanged.
    """
    fresh = recent_history(listens, limit).withColumnRenamed("history", "_new")
    old = stored.select("user_id", F.col("tracks").alias("_old"))
    empty = F.array().cast("array<string>")
    return fresh.join(old, "user_id", "full").select(
        "user_id",
        F.slice(F.concat(F.coalesce("_new", empty), F.coalesce("_old", empty)), 1, limit).alias("history"),
    )


def listen_positions(listens: DataFrame, n_buckets: int = 1024, bounds: tuple[int, int] | None = None) -> DataFrame:
    """Add ``pos``: 1-based position of each listen in its user's seq order.

    Counted per (user, seq bucket) and offset by the counts of the user's
    earlier buckets, so a hot user is numbered in many tasks.
    """
    staged = listens.withColumn("_bucket", seq_buckets(listens, "seq", n_buckets, bounds))
    local = F.row_number().over(Window.partitionBy("user_id", "_bucket").orderBy("seq"))
    counts = staged.groupBy("user_id", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(
        F.sum("_n").over(
            Window.partitionBy("user_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    offsets = counts.select("user_id", "_bucket", before.alias("_before"))
    return (
        staged.withColumn("_local", local)
        .join(offsets, ["user_id", "_bucket"])
        .withColumn("pos", (F.col("_before") + F.col("_local")).cast("bigint"))
        .drop("_local", "_before", "_bucket")
    )


def history_at_requests(
    requests: DataFrame,
    listens: DataFrame,
    stored: DataFrame,
    limit: int = HISTORY_LIMIT,
    n_buckets: int = 1024,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Per request, the user's history as of its seq: earlier listens newest first, then the stored list.

    Each request needs at most ``limit`` listens, the ones at positions
    (p - limit, p] where p counts the user's listens before it.  Listens are
    collected into one array per block of ``limit`` positions, so a request
    joins two arrays, the block of p and the one before, and never meets all
    of a hot user's listens.  The stored list is the block before the first, so
    it only meets requests that can still see it.
    """
    if bounds is None:
        bounds = seq_range(listens.select("seq").unionByName(requests.select("seq")))
    positioned = listen_positions(listens.select("seq", "user_id", "track_id"), n_buckets, bounds).persist()
    events = positioned.select("seq", "user_id", F.col("pos").alias("_pos"), F.lit(False).alias("_req")).unionByName(
        requests.select("seq", "user_id", F.lit(None).cast("bigint").alias("_pos"), F.lit(True).alias("_req"))
    )
    staged = events.withColumn("_bucket", seq_buckets(events, "seq", n_buckets, bounds)).withColumn(
        "_kind", F.when(F.col("_req"), 0).otherwise(1)
    )
    counted = carry(staged, ["user_id"], ["seq", "_kind"], "_bucket", F.col("_pos"), "_p").filter(F.col("_req"))
    reqs = counted.select("seq", "user_id", F.coalesce("_p", F.lit(0)).alias("_p"))
    reqs = reqs.withColumn("_block", F.floor((F.col("_p") - F.lit(1)) / F.lit(limit)).cast("bigint"))
    blocks = (
        positioned.groupBy("user_id", F.floor((F.col("pos") - F.lit(1)) / F.lit(limit)).cast("bigint").alias("_block"))
        .agg(F.sort_array(F.collect_list(F.struct("pos", "track_id"))).alias("_b"))
        .select("user_id", "_block", F.col("_b.track_id").alias("_tracks"))
    )
    old = stored.select("user_id", F.lit(-1).cast("bigint").alias("_block"), F.reverse(F.slice("tracks", 1, limit)).alias("_tracks"))
    blocks = blocks.unionByName(old)
    before = blocks.select("user_id", (F.col("_block") + F.lit(1)).alias("_block"), F.col("_tracks").alias("_earlier"))
    in_block = (F.col("_p") - F.col("_block") * F.lit(limit)).cast("int")
    empty = F.array().cast("array<string>")
    return (
        reqs.join(blocks, ["user_id", "_block"], "left")
        .join(before, ["user_id", "_block"], "left")
        .select(
            "seq",
            "user_id",
            F.slice(
                F.concat(
                    F.coalesce(F.reverse(F.slice("_tracks", F.lit(1), in_block)), empty),
                    F.coalesce(F.reverse("_earlier"), empty),
                ),
                1,
                limit,
            ).alias("history"),
        )
    )
