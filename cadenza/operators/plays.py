"""Analytics over accepted listens: play counts, daily activity, sessions, skew-aware sketches.

Inputs are accepted listens (one row per seq: seq, ts, user_id, track_id).
Aggregations are partial on the map side, so a hot track or a hot user sends
one partial row per task through the shuffle, not its raw listens.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.times import utc_day
from cadenza.operators.ordered import carry, seq_buckets
from cadenza.session import shared_dir


def _per_track_user(listens: DataFrame) -> DataFrame:
    """Listens reduced to one row per (track, user): plays, first and last time, first seq.

    Distinct listeners then become a plain count, so no aggregation needs
    Spark's Expand (which copies every row once per distinct aggregate), and a
    hot track is reduced map-side to one row per listener.
    """
    return listens.groupBy("track_id", "user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.min("seq").alias("_seq")
    )


def track_play_counts(listens: DataFrame) -> DataFrame:
    return _per_track_user(listens).groupBy("track_id").agg(
        F.sum("_n").cast("bigint").alias("plays"),
        F.count(F.lit(1)).alias("listeners"),
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"),
    )


def top_tracks_by_plays(listens: DataFrame, first_rows: DataFrame, k: int = 10) -> DataFrame:
    """The k most played tracks with the catalog name of each track's first row.

    The top k is taken before the join (TakeOrderedAndProject), so the name
    lookup joins k rows against the catalog.
    """
    plays = listens.groupBy("track_id").agg(F.count(F.lit(1)).alias("plays"))
    w = Window.orderBy(F.col("plays").desc(), F.col("track_id").asc())
    top = plays.orderBy(F.col("plays").desc(), F.col("track_id").asc()).limit(k)
    names = first_rows.select(F.col("id").alias("track_id"), "name")
    return (
        top.join(names, "track_id", "left")
        .withColumn("rank", F.row_number().over(w).cast("bigint"))
        .select("rank", "track_id", "plays", "name")
    )


def daily_active_listeners(listens: DataFrame) -> DataFrame:
    per_day_pair = listens.groupBy(utc_day("ts").alias("day"), "user_id", "track_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_day_pair.groupBy("day").agg(
        F.countDistinct("user_id").alias("listeners"),
        F.sum("_n").cast("bigint").alias("plays"),
        F.countDistinct("track_id").alias("tracks"),
    )


def approx_listeners_per_track(listens: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Exact plays and a HyperLogLog estimate of distinct listeners per track.

    A sketch has room for 2 ** ``lg_config_k`` registers, but starts as a short
    list of hashes, so the many tracks with few listeners take a few bytes each.
    """
    return listens.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("listeners_est"),
    )


def heavy_hitter_tracks(listens: DataFrame, share: float = 0.01) -> DataFrame:
    """Tracks with at least ``share`` of all plays.

    Counts are summed within each task before they are shuffled, so a hot track
    costs no more than others; the counts are checkpointed for their two uses.
    """
    shared_dir(listens.sparkSession)
    counts = listens.groupBy("track_id").agg(F.count(F.lit(1)).alias("plays_est")).checkpoint()
    total = counts.agg(F.sum("plays_est")).first()[0] or 0
    return counts.filter(F.col("plays_est") >= F.lit(share * total))


def late_listens(
    listens: DataFrame, allowance_seconds: int = 300, n_buckets: int = 1024, bounds: tuple[int, int] | None = None
) -> DataFrame:
    """Listens whose ts lies more than the allowance before the latest ts of any earlier seq.

    The running maximum over seq order is computed bucket by bucket (see
    ``ordered.carry``) instead of in one global window.
    """
    staged = listens.withColumn("_bucket", seq_buckets(listens, "seq", n_buckets, bounds))
    with_high = carry(staged, [], ["seq"], "_bucket", F.col("ts"), "high_ts", how="max")
    lag = F.floor(
        (F.unix_micros("high_ts") - F.unix_micros("ts")) / F.lit(1_000_000)
    ).cast("bigint")
    return with_high.filter(
        F.col("high_ts").isNotNull()
        & (F.unix_micros("high_ts") - F.unix_micros("ts") > F.lit(allowance_seconds * 1_000_000))
    ).select("seq", "ts", "user_id", "high_ts", lag.alias("lag_seconds"))


def listening_sessions(listens: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per-user sessions split at gaps longer than ``gap_seconds``.

    Rows are bucketed by (user, hour of ts), so a hot user is sorted in many
    tasks.  Inside a bucket every gap but the first is local; the first row's
    gap needs only the previous bucket's last time, and a session that began
    in an earlier hour is carried forward through a one-row-per-bucket
    summary.  One windowed pass over the listens, one small window over the
    summary, one join.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    rows = listens.select("user_id", "seq", "track_id", F.unix_micros("ts").alias("t")).withColumn(
        "_hour", F.floor(F.col("t") / F.lit(3_600_000_000)).cast("bigint")
    )
    in_bucket = Window.partitionBy("user_id", "_hour").orderBy("t", "seq")
    local = rows.withColumn("_prev", F.lag("t").over(in_bucket)).withColumn(
        "_inner_start", F.when(F.col("_prev").isNotNull() & (F.col("t") - F.col("_prev") > gap), F.col("t"))
    ).withColumn(
        "_last_inner", F.max("_inner_start").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))
    ).persist(StorageLevel.MEMORY_AND_DISK)
    buckets = local.groupBy("user_id", "_hour").agg(
        F.min("t").alias("_min_t"), F.max("t").alias("_max_t"), F.max("_inner_start").alias("_bucket_inner")
    )
    across = Window.partitionBy("user_id").orderBy("_hour")
    prev_max = F.lag("_max_t").over(across)
    first_starts = prev_max.isNull() | (F.col("_min_t") - prev_max > gap)
    summary = buckets.withColumn("_first_starts", first_starts).withColumn(
        "_bucket_last_start",
        F.coalesce(F.col("_bucket_inner"), F.when(F.col("_first_starts"), F.col("_min_t"))),
    ).withColumn(
        "_carried_start",
        F.last("_bucket_last_start", ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1)),
    ).select("user_id", "_hour", "_min_t", "_first_starts", "_carried_start")
    joined = local.join(summary, ["user_id", "_hour"])
    opening = F.when(F.col("_first_starts"), F.col("_min_t")).otherwise(F.col("_carried_start"))
    session = F.coalesce(F.col("_last_inner"), opening)
    return (
        joined.withColumn("_session_t", session)
        .groupBy("user_id", "_session_t")
        .agg(
            F.max("t").alias("_end_t"),
            F.count(F.lit(1)).alias("plays"),
            F.countDistinct("track_id").alias("distinct_tracks"),
        )
        .select(
            "user_id",
            F.timestamp_micros("_session_t").alias("start_ts"),
            F.timestamp_micros("_end_t").alias("end_ts"),
            "plays",
            "distinct_tracks",
        )
    )


def normalized_genre(genre) -> "F.Column":
    """Genre with outer white space removed (Unicode rules) and lower-cased; blank or NULL is 'unknown'."""
    trimmed = F.regexp_replace(genre, r"(?U)^\s+|\s+$", "")
    return F.when(trimmed.isNull() | (trimmed == ""), F.lit("unknown")).otherwise(F.lower(trimmed))


def genre_play_counts(listens: DataFrame, first_rows: DataFrame) -> DataFrame:
    """Plays and listeners per normalized genre.

    Listens are first reduced to (track, user) counts, so the join with the
    catalog carries one row per distinct pair, not one per listen of a hot
    track.
    """
    pairs = listens.groupBy("track_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    genres = first_rows.select(F.col("id").alias("track_id"), "genre")
    return (
        pairs.join(genres, "track_id", "left")
        .withColumn("genre", normalized_genre(F.col("genre")))
        .groupBy("genre")
        .agg(F.sum("n").cast("bigint").alias("plays"), F.countDistinct("user_id").alias("listeners"))
    )


def user_top_tracks(listens: DataFrame, k: int = 3) -> DataFrame:
    plays = listens.groupBy("user_id", "track_id").agg(F.count(F.lit(1)).alias("plays"))
    w = Window.partitionBy("user_id").orderBy(F.col("plays").desc(), F.col("track_id").asc())
    return (
        plays.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("user_id", F.col("rank").cast("int"), "track_id", "plays")
    )


def unknown_track_listens(listens: DataFrame, catalog: DataFrame) -> DataFrame:
    known = catalog.select(F.col("id").alias("track_id")).distinct()
    per_track = _per_track_user(listens).groupBy("track_id").agg(
        F.sum("_n").cast("bigint").alias("n_listens"),
        F.count(F.lit(1)).alias("n_users"),
        F.min("_seq").alias("first_seq"),
    )
    return per_track.join(known, "track_id", "left_anti")


def next_track_accuracy(
    listens: DataFrame, prefs: DataFrame, n_buckets: int = 1024, bounds: tuple[int, int] | None = None
) -> DataFrame:
    """Per user with a non-empty published list: how often its head is the next track played.

    The next listen of each row is found with the bucketed carry (reverse
    order), so a hot user does not land in one task.
    """
    lists = prefs.filter(F.size("tracks") > 0).select("user_id", "tracks")
    mine = listens.join(lists.select("user_id"), "user_id", "left_semi").select("user_id", "seq", "track_id")
    staged = mine.withColumn("_bucket", seq_buckets(mine, "seq", n_buckets, bounds))
    with_next = carry(staged, ["user_id"], ["seq"], "_bucket", F.col("track_id"), "next_track", reverse=True)
    scored = with_next.filter(F.col("next_track").isNotNull()).join(lists, "user_id")
    head = F.element_at("tracks", 1)
    return (
        scored.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("predictions"),
            F.count_if(F.col("next_track") == head).alias("hits"),
            F.count_if(F.array_contains("tracks", F.col("next_track"))).alias("in_list"),
        )
        .withColumn("hit_rate", (F.col("hits") / F.col("predictions")).cast("double"))
    )


def track_successors(
    listens: DataFrame, k: int = 10, n_buckets: int = 1024, bounds: tuple[int, int] | None = None
) -> DataFrame:
    """Per track, the ``k`` tracks that the same listeners most often play right after it.

    Ties go to the smaller ID.  Pairs are counted before they are ranked, so a
    popular track brings one row per distinct successor, not one per play.
    """
    mine = listens.select("user_id", "seq", "track_id")
    staged = mine.withColumn("_bucket", seq_buckets(mine, "seq", n_buckets, bounds))
    with_next = carry(staged, ["user_id"], ["seq"], "_bucket", F.col("track_id"), "next_track_id", reverse=True)
    pairs = with_next.filter(F.col("next_track_id").isNotNull()).groupBy("track_id", "next_track_id").agg(
        F.count(F.lit(1)).alias("plays")
    )
    w = Window.partitionBy("track_id").orderBy(F.col("plays").desc(), F.col("next_track_id").asc())
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("track_id", F.col("rank").cast("int"), "next_track_id", "plays")
    )


def listen_sample(listens: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample of accepted listens keyed by seq, repeatable for a seed."""
    from cadenza.functions.hashing import uniform

    return listens.filter(uniform(seed, "sample", F.col("seq")) < F.lit(fraction))
