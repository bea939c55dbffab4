"""Structured Streaming jobs over the listen log, the lookup log and the access log.

All jobs read Parquet tables as file streams and keep their results in
tables below an output folder, with the query checkpoint in
``<out>/_checkpoint``.  Exactly-once results across restarts come from two
rules: a micro-batch writes only to parts named by its batch id (a replayed
batch overwrites its own part), and events already present in earlier parts
are never added again (seq is the event key).  Nothing is dropped for
lateness: order comes from seq, not from event time.

Each ``start_*`` function starts a query (``availableNow`` by default, so a
run processes what is there and stops; a later run resumes from the
checkpoint).  The ``(spark, root)`` functions run a query over a folder of
tables to the end and return the resulting table.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from cadenza.functions.hashing import DEFAULT_SEED
from cadenza.functions.times import utc_day, utc_hour
from cadenza.operators import http_metrics as hm
from cadenza.operators import serving
from cadenza.operators.history import HISTORY_LIMIT
from cadenza.operators.listens import classify_listens
from cadenza.plans import common
from cadenza.plans.access_log import REQUEST_STATS_SQL
from cadenza.plans.listening import CLASSIFIED_LISTENS_CTE
from cadenza.plans.publishing import MERGE_LISTEN_BATCHES_SQL, RECORD_LISTENS_SQL, run_folder
from cadenza.plans.serving_jobs import (
    ANSWERED_REQUESTS_CTE,
    LATEST_RECOMMENDATION_SQL,
    MERGE_HISTORY_SNAPSHOT_SQL,
    SERVE_RECOMMENDATIONS_SQL,
)
from cadenza.session import shared_dir
from cadenza.sources.listen_table import LISTEN_SCHEMA, PREDICTION_SCHEMA, QUARANTINE_SCHEMA, KeyedEventTable
from cadenza.sources.tables import read_table, table_path
from cadenza.sources.upsert_log import UpsertLog
from cadenza.streaming.sources import read_stream, run_to_end

# Once a whole table has arrived, a streaming job equals its batch twin, so
# the twin's statement checks it.
STREAM_INGEST_LISTENS_SQL = MERGE_LISTEN_BATCHES_SQL
STREAM_RECORD_LISTENS_SQL = RECORD_LISTENS_SQL
STREAM_HISTORY_SQL = MERGE_HISTORY_SNAPSHOT_SQL
STREAM_CURRENT_RECS_SQL = LATEST_RECOMMENDATION_SQL
STREAM_SERVE_RECOMMENDATIONS_SQL = SERVE_RECOMMENDATIONS_SQL
STREAM_REQUEST_STATS_SQL = REQUEST_STATS_SQL
STREAM_HOURLY_TRACK_PLAYS_SQL = CLASSIFIED_LISTENS_CTE + """
SELECT date_trunc('hour', timezone('UTC', ts)) AS hour, track_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM accepted GROUP BY 1, 2
"""
STREAM_SERVING_COUNTERS_SQL = ANSWERED_REQUESTS_CTE + """
, per_window AS (
  SELECT make_timestamp(CAST(floor(epoch_us(ts) / 15000000) * 15000000 AS BIGINT)) AS window_start,
         count(*) FILTER (WHERE cache_hit) AS cache_hits, count(*) FILTER (WHERE NOT cache_hit) AS cache_misses,
         count(*) FILTER (WHERE NOT cache_hit) AS fallbacks_used
  FROM answered GROUP BY 1
)
SELECT window_start, cache_hits, cache_misses, fallbacks_used,
       CAST(sum(cache_hits) OVER w AS BIGINT) AS total_hits, CAST(sum(cache_misses) OVER w AS BIGINT) AS total_misses,
       CAST(sum(fallbacks_used) OVER w AS BIGINT) AS total_fallbacks
FROM per_window WINDOW w AS (ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

REQUEST_SCHEMA = "seq BIGINT, ts TIMESTAMP, user_id STRING, day DATE"
ENTRIES_SCHEMA = "user_id STRING, seqs ARRAY<BIGINT>, tracks ARRAY<STRING>"
CURRENT_SCHEMA = "user_id STRING, recommendation STRING, seq BIGINT, source STRING"
ANSWER_SCHEMA = "seq BIGINT, ts TIMESTAMP, user_id STRING, recommendation STRING, cache_hit BOOLEAN, fallback_used BOOLEAN"
WINDOW_SCHEMA = "window_start TIMESTAMP, cache_hits BIGINT, cache_misses BIGINT, fallbacks_used BIGINT"
HOURLY_SCHEMA = "hour TIMESTAMP, track_id STRING, plays BIGINT, listeners BIGINT"
STATS_SCHEMA = (
    "method STRING, path STRING, status INT, request_count BIGINT, duration_sum_seconds DOUBLE, "
    "bucket_counts ARRAY<BIGINT>"
)


def batch_writer(df: DataFrame, out: str, handle, available_now: bool = True):
    w = df.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out}/_checkpoint")
    return w.trigger(availableNow=True) if available_now else w


class ServingContext:
    """Published state read once when a query starts: preferences, the fallback pool and defaults."""

    def __init__(self, spark: SparkSession, root: str, seed: int = DEFAULT_SEED, published: bool = True):
        shared_dir(spark)
        # One row per user, so that a listen has one prediction.
        self.prefs = serving.list_heads(common.prefs(spark, root).select("user_id", "tracks").dropDuplicates(["user_id"])).persist()
        # Checkpointed: the ranking's numbering cannot sit inside a streaming plan,
        # and a stream-static join should read a fixed table.
        self.pool = common.pool(spark, root, published).checkpoint(eager=True)
        self.pool_n = serving.pool_size(self.pool)
        self.first_default = common.first_default(spark, root)
        self.prior_recs = common.prior_recs(spark, root)
        self.seed = seed

    def predict(self, listens: DataFrame) -> DataFrame:
        return serving.predict_next(listens, self.prefs, self.pool, self.first_default, self.seed, pool_n=self.pool_n)


# --- ingest -----------------------------------------------------------------


def ingest_batch(batch: DataFrame, batch_id: int, listens: KeyedEventTable, quarantine: KeyedEventTable) -> DataFrame:
    """Merge one micro-batch; returns the accepted rows this batch added."""
    classified = classify_listens(batch).withColumn("day", utc_day("ts")).persist()
    listens.merge(
        classified.filter(F.col("reason").isNull()).select("seq", "ts", "user_id", "track_id", "day"), part=batch_id
    )
    quarantine.merge(
        classified.filter(F.col("reason").isNotNull()).select("seq", "ts", "body", "reason", "day"), part=batch_id
    )
    classified.unpersist()
    return listens.read_part(batch_id)


def start_ingest_listens(spark: SparkSession, source: str, out: str, available_now: bool = True) -> StreamingQuery:
    listens = KeyedEventTable(spark, f"{out}/listens", LISTEN_SCHEMA)
    quarantine = KeyedEventTable(spark, f"{out}/quarantine", QUARANTINE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, listens, quarantine)

    return batch_writer(read_stream(spark, source), out, handle, available_now).start()


def ingested_listens(spark: SparkSession, out: str) -> DataFrame:
    return KeyedEventTable(spark, f"{out}/listens", LISTEN_SCHEMA).read()


def ingested_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return KeyedEventTable(spark, f"{out}/quarantine", QUARANTINE_SCHEMA).read()


def stream_ingest_listens(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    folder = run_folder(spark, "stream_ingest_listens", out)
    run_to_end(start_ingest_listens(spark, table_path(root, "listen_log"), folder))
    return ingested_listens(spark, folder)


# --- record listens: predictions, history and current-recommendation state ---


def _merge_entries(prev: DataFrame, new_rows: DataFrame, limit: int) -> DataFrame:
    """Combine stored (seq, track) entries with new listens; newest ``limit`` by seq.

    New listens are cut to ``limit`` per user before they are collected.
    """
    newest = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("seq")))
    recent = new_rows.select("user_id", "seq", "track_id").withColumn("_r", newest).filter(F.col("_r") <= limit)
    fresh = recent.groupBy("user_id").agg(F.collect_list(F.struct("seq", "track_id")).alias("_new"))
    old = prev.select(
        "user_id", F.arrays_zip(F.col("seqs").alias("seq"), F.col("tracks").alias("track_id")).alias("_old")
    )
    empty = F.array().cast("array<struct<seq:bigint,track_id:string>>")
    merged = fresh.join(old, "user_id", "left").select(
        "user_id",
        F.slice(
            F.sort_array(F.array_distinct(F.concat(F.coalesce("_old", empty), "_new")), asc=False), 1, limit
        ).alias("_e"),
    )
    return merged.select("user_id", F.col("_e.seq").alias("seqs"), F.col("_e.track_id").alias("tracks"))


def start_record_listens(
    spark: SparkSession, root: str, source: str, out: str, seed: int = DEFAULT_SEED, available_now: bool = True
) -> StreamingQuery:
    ctx = ServingContext(spark, root, seed)
    listens = KeyedEventTable(spark, f"{out}/listens", LISTEN_SCHEMA)
    quarantine = KeyedEventTable(spark, f"{out}/quarantine", QUARANTINE_SCHEMA)
    predictions = KeyedEventTable(spark, f"{out}/predictions", PREDICTION_SCHEMA)
    history = UpsertLog(spark, f"{out}/history_state", ["user_id"], ENTRIES_SCHEMA)
    current = UpsertLog(spark, f"{out}/current_state", ["user_id"], CURRENT_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        added = ingest_batch(batch, batch_id, listens, quarantine)
        predictions.merge(ctx.predict(added.drop("day")).withColumn("day", utc_day("ts")), part=batch_id, distinct=True)
        preds = predictions.read_part(batch_id).persist()
        touched = preds.select("user_id").distinct()
        prev_hist = history.read(below=batch_id).join(touched, "user_id", "left_semi")
        history.write(_merge_entries(prev_hist, preds, HISTORY_LIMIT), batch_id)
        prev_cur = current.read(below=batch_id).join(touched, "user_id", "left_semi")
        writes = prev_cur.unionByName(
            preds.select("user_id", F.col("predicted_next").alias("recommendation"), "seq", F.lit("listen").alias("source"))
        )
        current.write(serving.latest_recommendation(writes), batch_id)
        preds.unpersist()

    return batch_writer(read_stream(spark, source), out, handle, available_now).start()


def recorded_history(spark: SparkSession, root: str, out: str, limit: int = HISTORY_LIMIT) -> DataFrame:
    """Final histories: streamed entries newest first, then the stored snapshot list, cut to ``limit``."""
    return _history_with_snapshot(UpsertLog(spark, f"{out}/history_state", ["user_id"], ENTRIES_SCHEMA).read(), spark, root, limit)


def _history_with_snapshot(entries: DataFrame, spark: SparkSession, root: str, limit: int) -> DataFrame:
    empty = F.array().cast("array<string>")
    snap = read_table(spark, root, "history_snapshot").select("user_id", F.col("tracks").alias("_old"))
    return entries.join(snap, "user_id", "full").select(
        "user_id", F.slice(F.concat(F.coalesce("tracks", empty), F.coalesce("_old", empty)), 1, limit).alias("history")
    )


def recorded_current(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Final current recommendations: published rows and streamed predictions, the largest seq winning."""
    streamed = UpsertLog(spark, f"{out}/current_state", ["user_id"], CURRENT_SCHEMA).read()
    published = common.prior_recs(spark, root).select("user_id", "recommendation", "seq", F.lit("published").alias("source"))
    return serving.latest_recommendation(published.unionByName(streamed))


def stream_record_listens(spark: SparkSession, root: str, out: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    folder = run_folder(spark, "stream_record_listens", out)
    run_to_end(start_record_listens(spark, root, table_path(root, "listen_log"), folder, seed))
    preds = KeyedEventTable(spark, f"{folder}/predictions", PREDICTION_SCHEMA).read()
    return preds.select("seq", "ts", "user_id", "track_id", "predicted_next")


# --- history as arbitrary state -------------------------------------------------


def _history_state_fn(limit: int):
    def update(key, pdfs, state):
        if key[0] is None:
            return
        heard = dict(zip(*state.get)) if state.exists else {}
        for p in pdfs:
            accepted = p["accepted"].to_numpy(bool)
            for seq, track in zip(p["seq"].to_numpy()[accepted].tolist(), p["track_id"].to_numpy()[accepted]):
                heard.setdefault(seq, track)
            if len(heard) > limit:
                heard = {seq: heard[seq] for seq in heapq.nlargest(limit, heard)}
        if not heard:  # nothing of this user was accepted yet
            return
        seqs = sorted(heard, reverse=True)
        tracks = [heard[seq] for seq in seqs]
        state.update((seqs, tracks))
        yield pd.DataFrame({"user_id": [key[0]], "seqs": [seqs], "tracks": [tracks]})

    return update


def start_stream_history(
    spark: SparkSession, source: str, out: str, limit: int = HISTORY_LIMIT, available_now: bool = True
) -> StreamingQuery:
    """Per-user bounded history kept in the state store; changed users are emitted each batch."""
    log = UpsertLog(spark, f"{out}/history_state", ["user_id"], ENTRIES_SCHEMA)
    # Rejected rows are dropped inside the state function: a Filter here would be
    # pushed into the body parse and repeat it for every condition.
    events = classify_listens(read_stream(spark, source)).select(
        "user_id", "seq", "track_id", F.col("reason").isNull().alias("accepted")
    )
    updates = events.groupBy("user_id").applyInPandasWithState(
        _history_state_fn(limit),
        ENTRIES_SCHEMA,
        "seqs ARRAY<BIGINT>, tracks ARRAY<STRING>",
        "Update",
        GroupStateTimeout.NoTimeout,
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)

    w = updates.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", f"{out}/_checkpoint")
    return (w.trigger(availableNow=True) if available_now else w).start()


def stream_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    folder = run_folder(spark, "stream_history", out)
    run_to_end(start_stream_history(spark, table_path(root, "listen_log"), folder))
    return recorded_history(spark, root, folder)


# --- current recommendation as a streaming aggregation -------------------------


def start_stream_current_recs(
    spark: SparkSession, root: str, source: str, out: str, seed: int = DEFAULT_SEED, available_now: bool = True
) -> StreamingQuery:
    ctx = ServingContext(spark, root, seed)
    log = UpsertLog(spark, f"{out}/current_state", ["user_id"], CURRENT_SCHEMA)
    # Rejected rows are masked inside the aggregate rather than filtered out: a
    # Filter here would be pushed into the body parse and repeat it per condition.
    events = classify_listens(read_stream(spark, source))
    latest = events.groupBy("user_id").agg(F.max(F.when(F.col("reason").isNull(), F.col("seq"))).alias("seq"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A prediction depends on the user and seq alone, and only that of a user's latest listen stays.
        listens = batch.filter(F.col("seq").isNotNull()).select("seq", F.lit(None).cast("timestamp").alias("ts"), "user_id", F.lit(None).cast("string").alias("track_id"))
        preds = ctx.predict(listens)
        log.write(preds.select("user_id", F.col("predicted_next").alias("recommendation"), "seq", F.lit("listen").alias("source")), batch_id)

    w = latest.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", f"{out}/_checkpoint")
    return (w.trigger(availableNow=True) if available_now else w).start()


def stream_current_recs(spark: SparkSession, root: str, out: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    folder = run_folder(spark, "stream_current_recs", out)
    run_to_end(start_stream_current_recs(spark, root, table_path(root, "listen_log"), folder, seed))
    return recorded_current(spark, root, folder)


# --- serving requests against streamed listens -------------------------------


def listens_and_requests(spark: SparkSession, listen_source: str, request_source: str) -> DataFrame:
    """Both logs as one stream; ``kind`` is 'listen' or 'request'."""
    listens = read_stream(spark, listen_source).select(
        "seq", "ts", "body", F.lit(None).cast("string").alias("user_id"), F.lit("listen").alias("kind")
    )
    requests = read_stream(spark, request_source).select(
        "seq", "ts", F.lit(None).cast("string").alias("body"), "user_id", F.lit("request").alias("kind")
    )
    return listens.unionByName(requests)


def ingest_both(batch: DataFrame, batch_id: int, listens: KeyedEventTable, quarantine: KeyedEventTable, requests: KeyedEventTable) -> DataFrame:
    """Merge a micro-batch of ``listens_and_requests`` into its tables; returns the accepted listens it added."""
    added = ingest_batch(batch.filter(F.col("kind") == "listen").select("seq", "ts", "body"), batch_id, listens, quarantine)
    requests.merge(batch.filter(F.col("kind") == "request").select("seq", "ts", "user_id", utc_day("ts").alias("day")), part=batch_id)
    return added


def start_stream_serving(
    spark: SparkSession,
    root: str,
    listen_source: str,
    request_source: str,
    out: str,
    seed: int = DEFAULT_SEED,
    available_now: bool = True,
    every_seconds: int = 15,
) -> StreamingQuery:
    """Answer requests from the latest earlier write, whatever the arrival order of the two streams.

    Each micro-batch stores new listens (with their predictions) and new
    requests, then re-answers every request of the users it touched, so a
    listen that arrives after a later request still corrects that answer.
    Answers are an upsert log keyed by request seq; hit, miss and fallback
    counts per ``every_seconds`` window are kept as a second upsert log,
    recomputed for the windows a micro-batch touched.
    """
    ctx = ServingContext(spark, root, seed)
    listens = KeyedEventTable(spark, f"{out}/listens", LISTEN_SCHEMA)
    quarantine = KeyedEventTable(spark, f"{out}/quarantine", QUARANTINE_SCHEMA)
    predictions = KeyedEventTable(spark, f"{out}/predictions", PREDICTION_SCHEMA)
    reqs = KeyedEventTable(spark, f"{out}/requests", REQUEST_SCHEMA)
    answers = UpsertLog(spark, f"{out}/answers", ["seq"], ANSWER_SCHEMA)
    counters = UpsertLog(spark, f"{out}/window_counters", ["window_start"], WINDOW_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        added = ingest_both(batch, batch_id, listens, quarantine, reqs)
        predictions.merge(ctx.predict(added.drop("day")).withColumn("day", utc_day("ts")), part=batch_id, distinct=True)
        touched = (
            predictions.read_part(batch_id).select("user_id").unionByName(reqs.read_part(batch_id).select("user_id")).distinct()
        )
        # As long as all that is stored came with this batch, it touches every user.
        first = not any(n < batch_id for n in predictions.complete_parts() + reqs.complete_parts())
        mine = lambda rows: rows.filter("user_id is not null") if first else rows.join(touched, "user_id", "left_semi")
        writes = serving.recommendation_writes(mine(ctx.prior_recs), mine(predictions.read()))
        answers.write(serving.serve_requests(mine(reqs.read()).drop("day"), writes, ctx.pool, ctx.seed, pool_n=ctx.pool_n), batch_id)
        # Counters of the 15-second windows whose requests were (re)answered in this batch.
        touched_windows = answers.read_part(batch_id).select(_window_start(every_seconds).alias("window_start")).distinct()
        latest = answers.read().withColumn("window_start", _window_start(every_seconds))
        counters.write(_window_counts(latest.join(touched_windows, "window_start", "left_semi")), batch_id)
        batch.unpersist()

    return batch_writer(listens_and_requests(spark, listen_source, request_source), out, handle, available_now).start()


def served_answers(spark: SparkSession, out: str) -> DataFrame:
    return UpsertLog(spark, f"{out}/answers", ["seq"], ANSWER_SCHEMA).read()


def stream_serve_recommendations(spark: SparkSession, root: str, out: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    folder = run_folder(spark, "stream_serve_recommendations", out)
    run_to_end(
        start_stream_serving(spark, root, table_path(root, "listen_log"), table_path(root, "rec_requests"), folder, seed)
    )
    return served_answers(spark, folder)


def _window_start(every_seconds: int):
    width = every_seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros("ts") / F.lit(width)) * F.lit(width))


def _window_counts(answers: DataFrame) -> DataFrame:
    return answers.groupBy("window_start").agg(
        F.count_if(F.col("cache_hit")).alias("cache_hits"),
        F.count_if(~F.col("cache_hit")).alias("cache_misses"),
        F.count_if(F.col("fallback_used")).alias("fallbacks_used"),
    )


def with_running_totals(per_window: DataFrame) -> DataFrame:
    """Add cumulative totals in window order (one row per window: bounded by the time span)."""
    running = Window.orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    return per_window.select(
        "window_start",
        "cache_hits",
        "cache_misses",
        "fallbacks_used",
        F.sum("cache_hits").over(running).cast("bigint").alias("total_hits"),
        F.sum("cache_misses").over(running).cast("bigint").alias("total_misses"),
        F.sum("fallbacks_used").over(running).cast("bigint").alias("total_fallbacks"),
    )


def counters_by_window(answers: DataFrame, every_seconds: int = 15) -> DataFrame:
    """Hit, miss and fallback counts per epoch-aligned window of request time, with running totals."""
    return with_running_totals(_window_counts(answers.withColumn("window_start", _window_start(every_seconds))))


def window_counters(spark: SparkSession, out: str) -> DataFrame:
    """The streamed per-window counters with running totals."""
    return with_running_totals(UpsertLog(spark, f"{out}/window_counters", ["window_start"], WINDOW_SCHEMA).read())


def stream_serving_counters(spark: SparkSession, root: str, out: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    folder = run_folder(spark, "stream_serving_counters", out)
    run_to_end(
        start_stream_serving(spark, root, table_path(root, "listen_log"), table_path(root, "rec_requests"), folder, seed)
    )
    return window_counters(spark, folder)


# --- access-log metrics ---------------------------------------------------------


def start_stream_request_stats(
    spark: SparkSession, source: str, out: str, buckets: list[float] | None = None, available_now: bool = True
) -> StreamingQuery:
    log = UpsertLog(spark, f"{out}/request_stats", ["method", "path", "status"], STATS_SCHEMA)
    stats = hm.request_stats(read_stream(spark, source), buckets)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)

    w = stats.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", f"{out}/_checkpoint")
    return (w.trigger(availableNow=True) if available_now else w).start()


def stream_request_stats(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    folder = run_folder(spark, "stream_request_stats", out)
    run_to_end(start_stream_request_stats(spark, table_path(root, "http_requests"), folder))
    return UpsertLog(spark, f"{folder}/request_stats", ["method", "path", "status"], STATS_SCHEMA).read()


# --- hourly plays with late updates -------------------------------------------


def start_stream_hourly_track_plays(spark: SparkSession, source: str, out: str, available_now: bool = True) -> StreamingQuery:
    """Plays and distinct listeners per (hour, track), recomputed for the hours a batch touches."""
    listens = KeyedEventTable(spark, f"{out}/listens", LISTEN_SCHEMA)
    quarantine = KeyedEventTable(spark, f"{out}/quarantine", QUARANTINE_SCHEMA)
    hourly = UpsertLog(spark, f"{out}/hourly", ["hour", "track_id"], HOURLY_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        added = ingest_batch(batch, batch_id, listens, quarantine)
        touched = added.select(utc_hour("ts").alias("hour"), "track_id", "day").distinct()
        days = [r["day"] for r in touched.select("day").distinct().collect()]
        if not days:
            hourly.write(spark.createDataFrame([], HOURLY_SCHEMA), batch_id)
            return
        rows = listens.read().filter(F.col("day").isin(days)).withColumn("hour", utc_hour("ts"))
        rows = rows.join(touched.drop("day"), ["hour", "track_id"], "left_semi")
        counts = rows.groupBy("hour", "track_id").agg(
            F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners")
        )
        hourly.write(counts, batch_id)

    return batch_writer(read_stream(spark, source), out, handle, available_now).start()


def stream_hourly_track_plays(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    folder = run_folder(spark, "stream_hourly_track_plays", out)
    run_to_end(start_stream_hourly_track_plays(spark, table_path(root, "listen_log"), folder))
    return UpsertLog(spark, f"{folder}/hourly", ["hour", "track_id"], HOURLY_SCHEMA).read()
