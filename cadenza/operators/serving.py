"""Serving semantics as table operations: predictions on listens, answers to lookups, state updates.

The API records a listen by predicting the user's next track and storing it
as their current recommendation, and answers a lookup from that stored value
or a random fallback.  Replaying logs of both against published state gives
the same answers without a key-value store:

* a prediction is the head of the user's published list, the first default
  title when that list is empty, or a uniform pick from the fallback pool
  when the user has no list;
* a lookup sees the latest write (published head or listen prediction) with a
  smaller seq; a missing or empty value is a miss and picks a fallback, which
  is not stored.

Random picks join the pool on ``rank = hash(seed, tag, user, seq) % N + 1``,
an equi-join on a uniformly spread key, instead of shipping the pool to
every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.hashing import DEFAULT_SEED, seeded_hash
from cadenza.functions.times import utc_day
from cadenza.operators.ordered import carry, seq_buckets

LISTEN_PICK = "listen_pick"
REQUEST_PICK = "request_pick"


def pick_rank(pool_size: int, seed: int, tag: str, *keys: Column) -> Column:
    """1-based pool position for a uniform pick; NULL from an empty pool."""
    if pool_size <= 0:
        return F.lit(None).cast("bigint")
    return seeded_hash(seed, tag, *keys) % F.lit(pool_size) + F.lit(1)


def attach_pick(df: DataFrame, pool: DataFrame, rank_col: str, out_col: str, spread_col: str = "seq") -> DataFrame:
    """Join the pool entry at ``rank_col`` (left join: NULL rank gives NULL).

    Rows that need no pick have a NULL rank; a NULL key would send all of them
    to one shuffle partition, so they get distinct negative keys (derived from
    ``spread_col``) that match no pool rank and spread evenly.
    """
    entries = pool.select(F.col("rank").alias("_pick_key"), F.col("track_id").alias(out_col))
    key = F.coalesce(F.col(rank_col), F.lit(-1) - F.pmod(F.col(spread_col), F.lit(1 << 20)))
    return df.withColumn("_pick_key", key).join(entries, "_pick_key", "left").drop("_pick_key", rank_col)


def pool_size(pool: DataFrame) -> int:
    return pool.count()


def fallback_picks(requests: DataFrame, pool: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """One uniform pick from the pool per request (seq, user_id, pick)."""
    n = pool_size(pool)
    staged = requests.select("seq", "user_id").withColumn(
        "_pick_rank", pick_rank(n, seed, REQUEST_PICK, F.col("user_id"), F.col("seq"))
    )
    return attach_pick(staged, pool, "_pick_rank", "pick")


def list_heads(prefs: DataFrame) -> DataFrame:
    """``prefs`` with lists cut to their first track: all that predictions need, and all that should travel with each listen."""
    return prefs.withColumn("tracks", F.slice("tracks", 1, 1))


def predict_next(
    listens: DataFrame,
    prefs: DataFrame,
    pool: DataFrame,
    first_default: str | None,
    seed: int = DEFAULT_SEED,
    pool_n: int | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Per accepted listen: predicted_next and its basis ('prefs', 'default', 'random').

    The track just heard plays no part.  ``first_default`` is the first
    default title, used for users whose published list is empty.
    """
    n = pool_size(pool) if pool_n is None else pool_n
    lists = list_heads(prefs).select("user_id", F.col("tracks").alias("_tracks"))
    return predict_from_lists(listens.join(lists, "user_id", "left"), pool, listen_rank(n, seed), first_default, keep)


def listen_rank(pool_n: int, seed: int = DEFAULT_SEED) -> Column:
    """The pool entry that a listen without a list picks."""
    return pick_rank(pool_n, seed, LISTEN_PICK, F.col("user_id"), F.col("seq"))


def predict_from_lists(
    joined: DataFrame, pool: DataFrame, rank: Column, first_default: str | None, keep: list[str] | None = None
) -> DataFrame:
    """Predictions for listens that come with their user's list, or its head, as ``_tracks``; those without one take the pool entry at ``rank``."""
    has_list = F.col("_tracks").isNotNull()
    basis = (
        F.when(has_list & (F.size("_tracks") > 0), F.lit("prefs"))
        .when(has_list, F.lit("default"))
        .otherwise(F.lit("random"))
    )
    staged = joined.withColumn("basis", basis).withColumn("_pick_rank", F.when(F.col("basis") == "random", rank))
    picked = attach_pick(staged, pool, "_pick_rank", "_pick")
    predicted = (
        F.when(F.col("basis") == "prefs", F.try_element_at("_tracks", F.lit(1)))
        .when(F.col("basis") == "default", F.lit(first_default))
        .otherwise(F.col("_pick"))
    )
    return picked.select(
        "seq", "ts", "user_id", "track_id", predicted.alias("predicted_next"), "basis", *(keep or [])
    )


def seed_current_recs(prefs: DataFrame) -> DataFrame:
    """Current recommendation = head of each non-empty published list, at the list's seq."""
    return prefs.filter(F.size("tracks") > 0).select(
        "user_id", F.try_element_at("tracks", F.lit(1)).alias("recommendation"), "seq"
    )


def recommendation_writes(prior_recs: DataFrame, predictions: DataFrame) -> DataFrame:
    """All writes of a current recommendation: published rows and listen predictions."""
    published = prior_recs.select(
        "user_id", "recommendation", "seq", F.lit("published").alias("source")
    )
    from_listens = predictions.select(
        "user_id", F.col("predicted_next").alias("recommendation"), "seq", F.lit("listen").alias("source")
    )
    return published.unionByName(from_listens)


def latest_recommendation(writes: DataFrame) -> DataFrame:
    """Per user, the write with the largest seq (partial aggregation: hot users stay cheap)."""
    latest = F.max_by(F.struct("recommendation", "seq", "source"), F.col("seq"))
    return writes.groupBy("user_id").agg(latest.alias("_w")).select(
        "user_id", "_w.recommendation", "_w.seq", "_w.source"
    )


def serve_requests(
    requests: DataFrame,
    writes: DataFrame,
    pool: DataFrame,
    seed: int = DEFAULT_SEED,
    n_buckets: int = 1024,
    pool_n: int | None = None,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Answer each request from the latest earlier write, or a fallback pick."""
    n = pool_size(pool) if pool_n is None else pool_n
    return answer_requests(stored_at_requests(requests, writes, n_buckets, bounds), pool, request_rank(n, seed))


def request_rank(pool_n: int, seed: int = DEFAULT_SEED) -> Column:
    """The pool entry that a request without a stored value picks."""
    return pick_rank(pool_n, seed, REQUEST_PICK, F.col("user_id"), F.col("seq"))


def stored_at_requests(
    requests: DataFrame, writes: DataFrame, n_buckets: int = 1024, bounds: tuple[int, int] | None = None
) -> DataFrame:
    """Requests with ``_stored``, the value their user had: that of the latest earlier write.

    What is published at a seq is there for the request with that seq; what a
    listen writes is there for later ones only.  Requests and writes are put on
    one seq order per user; the stored value at each request is carried from
    earlier writes with the bucketed carry, so a hot user is spread over many
    tasks.
    """
    reqs = requests.select("seq", "ts", "user_id", F.lit(0).alias("_kind"), F.lit(None).cast("struct<v:string>").alias("_w"))
    wr = writes.select(
        "seq",
        F.lit(None).cast("timestamp").alias("ts"),
        "user_id",
        F.when(F.col("source") == "published", -1).otherwise(1).alias("_kind"),
        F.struct(F.col("recommendation").alias("v")).alias("_w"),
    )
    events = reqs.unionByName(wr)
    staged = events.withColumn("_bucket", seq_buckets(events, "seq", n_buckets, bounds))
    carried = carry(staged, ["user_id"], ["seq", "_kind"], "_bucket", F.col("_w"), "_stored")
    return carried.filter(F.col("_kind") == 0).select("seq", "ts", "user_id", F.col("_stored.v").alias("_stored"))


def answer_requests(requests: DataFrame, pool: DataFrame, rank: Column) -> DataFrame:
    """Answers to requests that come with their ``_stored`` value; missing and empty ones take the pool entry at ``rank``."""
    hit = F.col("_stored").isNotNull() & (F.col("_stored") != "")
    staged = requests.withColumn("cache_hit", F.coalesce(hit, F.lit(False))).withColumn("_pick_rank", F.when(~F.col("cache_hit"), rank))
    picked = attach_pick(staged, pool, "_pick_rank", "_pick")
    return picked.select(
        "seq",
        "ts",
        "user_id",
        F.when(F.col("cache_hit"), F.col("_stored")).otherwise(F.col("_pick")).alias("recommendation"),
        "cache_hit",
        (~F.col("cache_hit")).alias("fallback_used"),
    )


def recommendation_uptake(
    listens: DataFrame, writes: DataFrame, n_buckets: int = 1024, bounds: tuple[int, int] | None = None
) -> DataFrame:
    """Per UTC day: listens, listens that had a stored recommendation, and listens that played it.

    The stored value at a listen is the latest write with a smaller seq (the
    listen's own prediction is written at its seq and is not visible to it).
    """
    ls = listens.select("seq", "ts", "user_id", "track_id", F.lit(True).alias("_is_listen"), F.lit(None).cast("struct<v:string>").alias("_w"))
    wr = writes.select(
        "seq",
        F.lit(None).cast("timestamp").alias("ts"),
        "user_id",
        F.lit(None).cast("string").alias("track_id"),
        F.lit(False).alias("_is_listen"),
        F.struct(F.col("recommendation").alias("v")).alias("_w"),
    )
    events = ls.unionByName(wr)
    staged = events.withColumn("_bucket", seq_buckets(events, "seq", n_buckets, bounds)).withColumn(
        "_kind", F.when(F.col("_is_listen"), 0).otherwise(1)
    )
    carried = carry(staged, ["user_id"], ["seq", "_kind"], "_bucket", F.col("_w"), "_stored").filter(F.col("_is_listen"))
    stored = F.col("_stored.v")
    has = stored.isNotNull() & (stored != "")
    return (
        carried.groupBy(utc_day("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("listens"),
            F.count_if(has).alias("with_recommendation"),
            F.count_if(has & (stored == F.col("track_id"))).alias("matched"),
        )
        .withColumn("match_rate", (F.col("matched") / F.col("listens")).cast("double"))
    )


def serving_counters(responses: DataFrame) -> DataFrame:
    return responses.agg(
        F.count_if(F.col("cache_hit")).alias("cache_hits"),
        F.count_if(~F.col("cache_hit")).alias("cache_misses"),
        F.count_if(F.col("fallback_used")).alias("fallbacks_used"),
    )


def daily_serving_counters(responses: DataFrame) -> DataFrame:
    return (
        responses.withColumn("day", utc_day("ts"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("cache_hit")).alias("cache_hits"),
            F.count_if(~F.col("cache_hit")).alias("cache_misses"),
            F.countDistinct("user_id").alias("users"),
        )
        .withColumn("hit_rate", (F.col("cache_hits") / F.col("requests")).cast("double"))
    )


def listen_fallback_counts(predictions: DataFrame) -> DataFrame:
    return (
        predictions.withColumn("day", utc_day("ts"))
        .groupBy("day", "basis")
        .agg(F.count(F.lit(1)).alias("n_listens"), F.countDistinct("user_id").alias("n_users"))
    )


def upsert_by_user(old: DataFrame, new: DataFrame) -> DataFrame:
    """Users in ``new`` take its row; every other user keeps the ``old`` row."""
    return old.join(new.select("user_id"), "user_id", "left_anti").unionByName(new)


def cold_users(listens: DataFrame, requests: DataFrame, prefs: DataFrame, prior_recs: DataFrame) -> DataFrame:
    events = listens.select("user_id", "seq", F.lit(1).alias("_l")).unionByName(
        requests.select("user_id", "seq", F.lit(0).alias("_l"))
    )
    per_user = events.groupBy("user_id").agg(
        F.count_if(F.col("_l") == 1).alias("n_listens"),
        F.count_if(F.col("_l") == 0).alias("n_requests"),
        F.min("seq").alias("first_seq"),
    )
    return per_user.join(prefs.select("user_id"), "user_id", "left_anti").join(
        prior_recs.select("user_id"), "user_id", "left_anti"
    )


def listener_activity(
    listeners: DataFrame, listens: DataFrame, requests: DataFrame, prefs: DataFrame, prior_recs: DataFrame
) -> DataFrame:
    events = listens.select("user_id", "ts", F.lit(1).alias("_l")).unionByName(
        requests.select("user_id", "ts", F.lit(0).alias("_l"))
    )
    per_user = events.groupBy("user_id").agg(
        F.count_if(F.col("_l") == 1).alias("listens"),
        F.count_if(F.col("_l") == 0).alias("requests"),
        F.max("ts").alias("last_event_ts"),
    )
    has_prefs = prefs.select("user_id", F.lit(True).alias("has_prefs"))
    has_rec = prior_recs.filter(F.col("recommendation") != "").select("user_id", F.lit(True).alias("has_rec"))
    return (
        listeners.select("user_id", "country", "plan")
        .join(per_user, "user_id", "left")
        .join(has_prefs, "user_id", "left")
        .join(has_rec, "user_id", "left")
        .select(
            "user_id",
            "country",
            "plan",
            F.coalesce("listens", F.lit(0)).cast("bigint").alias("listens"),
            F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
            "last_event_ts",
            F.coalesce("has_prefs", F.lit(False)).alias("has_prefs"),
            F.coalesce("has_rec", F.lit(False)).alias("has_rec"),
        )
    )


def plays_by_country_plan(listens: DataFrame, listeners: DataFrame) -> DataFrame:
    """Daily plays and listeners by country and plan.

    Listens are reduced to (day, user) counts before the join with the
    listener table, so a hot user joins as one row per day.
    """
    per_user_day = listens.groupBy(utc_day("ts").alias("day"), "user_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    people = listeners.select("user_id", "country", "plan", F.lit(True).alias("_known"))
    joined = per_user_day.join(people, "user_id", "left")
    return (
        joined.select(
            "day",
            "user_id",
            "n",
            F.coalesce("country", F.lit("unknown")).alias("country"),
            F.when(F.col("_known"), F.col("plan")).otherwise(F.lit("unknown")).alias("plan"),
        )
        .groupBy("day", "country", "plan")
        .agg(F.sum("n").cast("bigint").alias("plays"), F.countDistinct("user_id").alias("listeners"))
    )
