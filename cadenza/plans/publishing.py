"""Jobs that publish serving state: training, listen recording, incremental runs and cache rendering.

Outputs go to versioned snapshots below a folder of the shared checkpoint
location (``spark.checkpoint.dir``), or below ``out`` when given.  Results
are read back from what was written, which also cuts the lineage: a lost
executor recomputes from Parquet, not from the whole training plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.hashing import DEFAULT_SEED
from cadenza.functions.times import utc_day
from cadenza.operators import bootstrap
from cadenza.operators import catalog as cat
from cadenza.operators import history as hist
from cadenza.operators import model as mdl
from cadenza.operators import ratings as rt
from cadenza.operators import serving
from cadenza.operators.listens import accepted_events, listen_events, quarantined_events
from cadenza.operators.releases import RankingReleases, with_valid_lists
from cadenza.operators.withdrawal import withdraw_tracks
from cadenza.plans import common
from cadenza.plans.common import run_folder
from cadenza.plans.listening import CLASSIFIED_LISTENS_CTE
from cadenza.plans.serving_jobs import PREDICTED_LISTENS_CTE, RECOMMENDATION_WRITES_CTE
from cadenza.sources import key_values as kv
from cadenza.sources import snapshots as snap
from cadenza.sources.listen_table import (
    LISTEN_SCHEMA,
    PREDICTION_SCHEMA,
    QUARANTINE_SCHEMA,
    KeyedEventTable,
)
from cadenza.sources.tables import read_table


def _next_seq(*tables: DataFrame) -> int:
    tops = [t.agg(F.max("seq").alias("m")).first()["m"] for t in tables]
    return max([t for t in tops if t is not None] or [0]) + 1


def train_and_publish_to(
    spark: SparkSession,
    raw_catalog: DataFrame,
    raw_ratings: DataFrame,
    prior_prefs: DataFrame,
    prior_recs: DataFrame,
    out: str,
    settings: mdl.ModelSettings = mdl.ModelSettings(),
    k: int = 10,
) -> tuple[DataFrame, int]:
    """Train, then publish catalog, ranking, preference lists and current recommendations.

    The catalog is validated before anything is written, so a catalog without
    ``id`` or ``name`` publishes nothing.  Returns the published lists of the
    trained users and the publish seq.
    """
    catalog = cat.normalize_catalog(raw_catalog)
    prepared = mdl.prepare(raw_ratings, settings)
    model = mdl.fit(prepared, settings)
    lists = _written(mdl.top_lists(model, prepared, k), out)
    snap.publish(catalog, out, "catalog")
    snap.publish(cat.popularity_ranking(raw_catalog), out, "ranking")
    return _publish_lists(spark, lists, prior_prefs, prior_recs, out)


def _written(lists: DataFrame, out: str) -> DataFrame:
    """New lists, written so that what follows, or a failure there, doesn't compute them again."""
    path = f"{out}/_scored_lists"
    lists.write.mode("overwrite").parquet(path)
    return lists.sparkSession.read.parquet(path)


def _publish_lists(
    spark: SparkSession, lists: DataFrame, prior_prefs: DataFrame, prior_recs: DataFrame, out: str
) -> tuple[DataFrame, int]:
    """Publish lists and current recommendations in which the users of ``lists`` are replaced; returns their lists and the publish seq."""
    seq = _next_seq(prior_prefs, prior_recs)
    new_prefs = lists.withColumn("seq", F.lit(seq).cast("bigint"))
    snap.publish(serving.upsert_by_user(prior_prefs.select("user_id", "tracks", "seq"), new_prefs), out, "prefs")
    heads = serving.seed_current_recs(new_prefs)
    snap.publish(serving.upsert_by_user(prior_recs.select("user_id", "recommendation", "seq"), heads), out, "current_rec")
    return snap.read_latest(spark, out, "prefs").filter(F.col("seq") == seq).select("user_id", "tracks"), seq


def roll_out_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Put a catalog delivery into service and withdraw the tracks it no longer holds.

    Publishes the catalog, its popularity ranking, the preference lists and the
    current recommendations.  Default titles can always be served.  Changed
    rows get a new seq, all others keep theirs.  A delivery with a bad header
    ends the job before anything is published; after a failure further on the
    job can simply run again.
    """
    folder = run_folder(spark, "roll_out_catalog", out)
    prefs, recs = common.prefs(spark, root), common.prior_recs(spark, root)
    seq = F.lit(_next_seq(prefs, recs)).cast("bigint")
    catalog = common.published(spark, common.delivered_catalog(spark, root), "roll_out_catalog", "catalog", folder)
    snap.publish(cat.popularity_ranking(catalog), folder, "ranking")

    titles = common.defaults(spark, root).select(F.col("title").alias("track_id"))
    state = _written(withdraw_tracks(prefs, recs, catalog.select(F.col("id").alias("track_id")).unionByName(titles)), folder)
    for name, old, value in (("prefs", prefs, "tracks"), ("current_rec", recs, "recommendation")):
        rows = old.select("user_id", "seq").join(state, "user_id")
        snap.publish(rows.select("user_id", value, F.when(F.col(f"new_{value}"), seq).otherwise(F.col("seq")).alias("seq")), folder, name)
    lists, current = snap.read_latest(spark, folder, "prefs"), snap.read_latest(spark, folder, "current_rec")
    return lists.drop("seq").join(current.drop("seq"), "user_id", "full").select("user_id", "tracks", "recommendation")


def retrain_from_listens(spark: SparkSession, root: str, out: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Train lists on what users played and publish them; returns each listener's new list.

    A heard track is wanted the more surely the more often it was played; one
    that wasn't heard is taken for unwanted, with little weight.
    """
    folder = run_folder(spark, "retrain_from_listens", out)
    plays = common.accepted(spark, root).groupBy("user_id", "track_id").agg(F.count("*").alias("rating"))
    settings = mdl.ModelSettings(seed=seed, train_weight=1.0, implicit=True)
    prepared = mdl.prepare(_written(plays, f"{folder}/_plays"), settings)
    lists = mdl.top_lists(mdl.fit(prepared, settings), prepared)
    return _publish_lists(spark, _written(lists, folder), common.prefs(spark, root), common.prior_recs(spark, root), folder)[0]


def train_and_publish(spark: SparkSession, root: str, out: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Train on ``user_ratings`` and publish new snapshots; returns each trained user's new list."""
    folder = run_folder(spark, "train_and_publish", out)
    published, _ = train_and_publish_to(
        spark,
        common.catalog(spark, root),
        read_table(spark, root, "user_ratings"),
        common.prefs(spark, root),
        common.prior_recs(spark, root),
        folder,
        mdl.ModelSettings(seed=seed),
    )
    return published


def bootstrap_then_train(
    spark: SparkSession, root: str, ratings: DataFrame | None = None, out: str | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train and publish on ``ratings``, or on starter ratings from catalog popularity while there are none."""
    folder = run_folder(spark, "bootstrap_then_train", out)
    catalog = common.catalog(spark, root)
    if ratings is None or ratings.filter("rating is not null").isEmpty():
        # Training reads its ratings several times.
        ratings = _written(bootstrap.bootstrap_ratings(read_table(spark, root, "listeners"), catalog, seed=seed), f"{folder}/_starter")
    published, _ = train_and_publish_to(
        spark, catalog, ratings, common.prefs(spark, root), common.prior_recs(spark, root), folder, mdl.ModelSettings(seed=seed)
    )
    return published


def retrain_then_replay(spark: SparkSession, root: str, out: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Retrain and republish, then replay listens and requests against the new state."""
    from cadenza.plans.serving_jobs import responses

    folder = run_folder(spark, "retrain_then_replay", out)
    train_and_publish_to(
        spark,
        common.catalog(spark, root),
        read_table(spark, root, "user_ratings"),
        common.prefs(spark, root),
        common.prior_recs(spark, root),
        folder,
        mdl.ModelSettings(seed=seed),
    )
    prefs = snap.read_latest(spark, folder, "prefs")
    recs = snap.read_latest(spark, folder, "current_rec")
    return responses(spark, root, seed, prefs=prefs, recs=recs)


PUBLISH_SEQ = 177361920000000000


def serve_across_publish(
    spark: SparkSession, root: str, publish_seq: int = PUBLISH_SEQ, out: str | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Replay listens and requests while new lists and a new catalog ranking are published at ``publish_seq``.

    Events up to there see the old state, the event with that seq and later
    ones the new one.  Rankings, lists, predictions and current recommendations
    are published as snapshots, and the answers come from these.  The snapshot
    of current recommendations is the state right after the publish.
    """
    folder = run_folder(spark, "serve_across_publish", out)

    def published(df: DataFrame, name: str) -> DataFrame:
        return snap.read_version(spark, folder, name, snap.publish(df, folder, name))

    at = F.lit(publish_seq).cast("bigint")
    rankings = RankingReleases(
        [(0, published(common.ranking(spark, root), "ranking")), (publish_seq, published(cat.popularity_ranking(common.delivered_catalog(spark, root)), "ranking"))]
    )
    old_lists = published(common.prefs(spark, root).select("user_id", "tracks", "seq"), "prefs")
    new_lists = rt.best_rated_lists(read_table(spark, root, "user_ratings")).withColumn("seq", at)
    new_lists = published(serving.upsert_by_user(old_lists, new_lists), "prefs").where(F.col("seq") == at)

    pool = rankings.pool()
    listens = with_valid_lists(common.accepted(spark, root), serving.list_heads(old_lists.unionByName(new_lists)))
    rank = rankings.rank(lambda n: serving.listen_rank(n, seed))
    predictions = published(serving.predict_from_lists(listens, pool, rank, common.first_default(spark, root)), "listen_predictions")

    writes = serving.recommendation_writes(common.prior_recs(spark, root), predictions)
    before = serving.latest_recommendation(writes.where(F.col("seq") < at)).select("user_id", "recommendation", "seq")
    current = published(serving.upsert_by_user(before, serving.seed_current_recs(new_lists)), "current_rec")
    heads = current.where(F.col("seq") == at).withColumn("source", F.lit("published"))
    stored = serving.stored_at_requests(common.requests(spark, root), writes.unionByName(heads), bounds=common.event_seq_range(spark, root))
    return published(serving.answer_requests(stored, pool, rankings.rank(lambda n: serving.request_rank(n, seed))), "answers")


def record_listens(spark: SparkSession, root: str, out: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Validate a batch of raw listens, predict next tracks, and publish histories and current recommendations.

    Rejected rows are published to ``quarantine``.  The predictions are
    written once and read back, and the history and current-recommendation
    tables are derived from that written table.  Rerunning over the same rows
    publishes identical tables.
    """
    folder = run_folder(spark, "record_listens", out)
    # Both kinds of rows come from one pass over the log.
    events = listen_events(read_table(spark, root, "listen_log")).persist()
    snap.publish(quarantined_events(events), folder, "quarantine")
    preds = serving.predict_next(
        accepted_events(events), common.prefs(spark, root), common.pool(spark, root), common.first_default(spark, root), seed
    )
    snap.publish(preds, folder, "listen_predictions")
    events.unpersist()
    preds = snap.read_latest(spark, folder, "listen_predictions", PREDICTION_SCHEMA.replace(", day DATE", ""))
    history = hist.merge_history(preds.select("seq", "user_id", "track_id"), read_table(spark, root, "history_snapshot"))
    snap.publish(history, folder, "history")
    current = serving.latest_recommendation(serving.recommendation_writes(common.prior_recs(spark, root), preds))
    snap.publish(current, folder, "current_rec")
    return preds.select("seq", "ts", "user_id", "track_id", "predicted_next")


RECORD_LISTENS_SQL = PREDICTED_LISTENS_CTE + "SELECT seq, ts, user_id, track_id, predicted_next FROM predicted"


LISTEN_STATE = "user_id STRING, history ARRAY<STRING>, recommendation STRING, seq BIGINT, source STRING, last_seq BIGINT"


def _default_cuts(listens: DataFrame, n_ranges: int = 3) -> list[int]:
    probs = [i / n_ranges for i in range(1, n_ranges)]
    return sorted({int(q) for q in listens.approxQuantile("seq", probs, 0.001)})


def incremental_record_listens(
    spark: SparkSession,
    root: str,
    cuts: list[int] | None = None,
    out: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Process listens in successive seq ranges, each starting from the state the previous one left.

    Histories, recommendations and the last seq they include are one snapshot,
    which readers see whole or not at all.  So a run may stop anywhere, and a
    later one, with other ranges or more listens, goes on behind that seq.
    """
    folder = run_folder(spark, "incremental_record_listens", out)
    log = read_table(spark, root, "listen_log")
    accepted_all = common.accepted(spark, root)
    bounds = cuts if cuts is not None else _default_cuts(log)
    prefs = common.prefs(spark, root)
    pool = common.pool(spark, root)
    n = serving.pool_size(pool)
    first = common.first_default(spark, root)
    rec_columns = ["user_id", "recommendation", "seq", "source"]
    for upper in [*sorted(bounds), None]:
        state = snap.read_latest(spark, folder, "listen_state", LISTEN_STATE)
        last = state.agg(F.max("last_seq")).first()[0]
        ahead = (F.lit(True) if last is None else F.col("seq") > last) & (F.lit(True) if upper is None else F.col("seq") < upper)
        reached = log.filter(ahead).agg(F.max("seq")).first()[0]
        if reached is None and last is not None:
            continue
        if last is None:
            old_hist = read_table(spark, root, "history_snapshot")
            old_recs = common.prior_recs(spark, root).select("user_id", "recommendation", "seq", F.lit("published").alias("source"))
        else:
            old_hist = state.filter("history is not null").select("user_id", F.col("history").alias("tracks"))
            old_recs = state.filter("seq is not null").select(*rec_columns)
        batch = accepted_all.filter(ahead)
        preds = serving.predict_next(batch, prefs, pool, first, seed, pool_n=n)
        writes = old_recs.unionByName(
            preds.select("user_id", F.col("predicted_next").alias("recommendation"), "seq", F.lit("listen").alias("source"))
        )
        recs = serving.latest_recommendation(writes).select(*rec_columns)
        merged = hist.merge_history(batch, old_hist).join(recs, "user_id", "full")
        done = reached if reached is not None else last
        snap.publish(merged.withColumn("last_seq", F.lit(done).cast("bigint")), folder, "listen_state")
    return snap.read_latest(spark, folder, "listen_state", LISTEN_STATE).select("user_id", "history", "recommendation")


# Final state of one run over all listens: merged histories and the latest write per user.
INCREMENTAL_RECORD_LISTENS_SQL = RECOMMENDATION_WRITES_CTE + """
, fresh AS (
  SELECT user_id, list(track_id ORDER BY seq DESC) AS new_tracks FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) AS r FROM accepted) WHERE r <= 100
  GROUP BY user_id
), merged_history AS (
  SELECT coalesce(f.user_id, h.user_id) AS user_id,
         list_slice(list_concat(coalesce(f.new_tracks, []), coalesce(h.tracks, [])), 1, 100) AS history
  FROM fresh f FULL OUTER JOIN history_snapshot h ON h.user_id = f.user_id
), latest AS (
  SELECT user_id, recommendation FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) AS r FROM writes) WHERE r = 1
)
SELECT coalesce(m.user_id, l.user_id) AS user_id, m.history, l.recommendation
FROM merged_history m FULL OUTER JOIN latest l ON l.user_id = m.user_id
"""


def merge_listen_batches(
    spark: SparkSession, root: str, cuts: list[int] | None = None, out: str | None = None, rerun_last: bool = True
) -> DataFrame:
    """Merge seq-range batches of validated listens into a seq-keyed table laid out by day.

    By default the listen log is cut into three ranges and the last one is
    merged twice, which must change nothing.
    """
    folder = run_folder(spark, "merge_listen_batches", out)
    raw = read_table(spark, root, "listen_log")
    classified = listen_events(raw).withColumn("day", utc_day("ts"))
    listens = KeyedEventTable(spark, f"{folder}/listens", LISTEN_SCHEMA)
    quarantine = KeyedEventTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
    bounds = cuts if cuts is not None else _default_cuts(raw)
    edges = [None, *sorted(bounds), None]
    ranges = list(zip(edges[:-1], edges[1:]))
    if rerun_last and ranges:
        ranges.append(ranges[-1])
    for lo, hi in ranges:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("seq") >= lo)
        if hi is not None:
            cond = cond & (F.col("seq") < hi)
        batch = classified.filter(cond)
        listens.merge(batch.filter(F.col("reason").isNull()).select("seq", "ts", "user_id", "track_id", "day"))
        quarantine.merge(batch.filter(F.col("reason").isNotNull()).select("seq", "ts", "body", "reason", "day"))
    return listens.read()


MERGE_LISTEN_BATCHES_SQL = (
    CLASSIFIED_LISTENS_CTE + "SELECT seq, ts, user_id, track_id, CAST(timezone('UTC', ts) AS DATE) AS day FROM accepted"
)


def export_key_values(spark: SparkSession, root: str) -> DataFrame:
    catalog = cat.normalize_catalog(common.catalog(spark, root))
    return kv.export_key_values(
        catalog,
        common.ranking(spark, root),
        common.prefs(spark, root),
        common.prior_recs(spark, root),
        read_table(spark, root, "history_snapshot"),
    )


def restore_from_key_values(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-user state rebuilt from cache entries; those that don't parse are written to the table ``unparsed``."""
    state, bad = kv.restore_state(export_key_values(spark, root))
    common.published(spark, bad, "restore_from_key_values", "unparsed", out)
    return state


RESTORE_FROM_KEY_VALUES_SQL = """
SELECT coalesce(p.user_id, r.user_id, h.user_id) AS user_id, p.tracks AS prefs, r.recommendation, h.tracks AS history
FROM prior_prefs p FULL OUTER JOIN prior_recs r ON r.user_id = p.user_id
FULL OUTER JOIN history_snapshot h ON h.user_id = coalesce(p.user_id, r.user_id)
"""


def read_published_prefs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read the latest complete snapshot of preference lists; ``prior_prefs`` is published first where there is none.

    Before the first publish the read returns an empty table of the same
    schema; a version still being written is never read.
    """
    folder = run_folder(spark, "read_published_prefs", out)
    if not snap.is_published(spark, folder, "prefs"):
        snap.publish(common.prefs(spark, root).select("user_id", "tracks", "seq"), folder, "prefs")
    return snap.read_latest(spark, folder, "prefs").select("user_id", "tracks")


READ_PUBLISHED_PREFS_SQL = "SELECT user_id, tracks FROM prior_prefs"


def snapshot_visibility(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish catalog, preferences and current recommendations twice and report what readers see.

    Between the two publishes an unfinished third version (no completion
    marker) is left in place of each table; readers keep seeing the last
    complete version.  One row per table and version: rows, complete, and
    whether it is the version a reader gets.
    """
    folder = run_folder(spark, "snapshot_visibility", out)
    tables = {
        "catalog": cat.normalize_catalog(common.catalog(spark, root)),
        "prefs": common.prefs(spark, root).select("user_id", "tracks", "seq"),
        "current_rec": common.prior_recs(spark, root).select("user_id", "recommendation", "seq"),
    }
    for name, df in tables.items():
        snap.publish(df, folder, name)
        snap.publish(df, folder, name)
        # A version whose write has not finished: data present, no marker.
        df.write.parquet(snap.version_path(folder, name, 3))
    rows = []
    for name in tables:
        visible = snap.latest_complete(spark, folder, name)
        for version, complete in snap.list_versions(spark, folder, name):
            n = spark.read.parquet(snap.version_path(folder, name, version)).count()
            rows.append((name, version, n, complete, version == visible))
    return spark.createDataFrame(rows, "table STRING, version INT, n_rows BIGINT, complete BOOLEAN, visible BOOLEAN")
