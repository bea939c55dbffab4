"""Serving jobs: predictions on listens, answers to lookups, current recommendations and histories.

Published state is the given snapshot tables (``prior_prefs``,
``prior_recs``, ``history_snapshot``) and the popularity ranking of the
catalog; the event logs are replayed against it in seq order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.hashing import DEFAULT_SEED, hash_sql
from cadenza.operators import history as hist
from cadenza.operators import ratings as rt
from cadenza.operators import serving
from cadenza.plans import common
from cadenza.plans.catalog_jobs import RANKING_CTE
from cadenza.plans.feedback import BEST_RATED_LISTS_CTE
from cadenza.plans.listening import CLASSIFIED_LISTENS_CTE
from cadenza.sources.tables import read_table


def predictions(
    spark: SparkSession, root: str, seed: int = DEFAULT_SEED, published: bool = True, prefs: DataFrame | None = None
) -> DataFrame:
    return serving.predict_next(
        common.accepted(spark, root),
        common.prefs(spark, root) if prefs is None else prefs,
        common.pool(spark, root, published),
        common.first_default(spark, root),
        seed,
    )


def predict_next(spark: SparkSession, root: str, seed: int = DEFAULT_SEED, published: bool = True) -> DataFrame:
    return predictions(spark, root, seed, published)


# Per accepted listen: head of the published list, first default title, or a pick from the ranking.
PREDICTED_LISTENS_CTE = (
    CLASSIFIED_LISTENS_CTE
    + ","
    + RANKING_CTE.replace("WITH ", "", 1)
    + f"""
, predicted AS (
  SELECT a.seq, a.ts, a.user_id, a.track_id,
         CASE WHEN p.user_id IS NOT NULL AND len(p.tracks) > 0 THEN p.tracks[1]
              WHEN p.user_id IS NOT NULL THEN (SELECT title FROM default_titles ORDER BY pos LIMIT 1)
              ELSE r.track_id END AS predicted_next,
         CASE WHEN p.user_id IS NOT NULL AND len(p.tracks) > 0 THEN 'prefs'
              WHEN p.user_id IS NOT NULL THEN 'default' ELSE 'random' END AS basis
  FROM accepted a LEFT JOIN prior_prefs p ON p.user_id = a.user_id
  LEFT JOIN ranking r ON p.user_id IS NULL
       AND r.rank = {hash_sql(DEFAULT_SEED, serving.LISTEN_PICK, 'a.user_id', 'a.seq')} % (SELECT count(*) FROM ranking) + 1
)
"""
)
PREDICT_NEXT_SQL = PREDICTED_LISTENS_CTE + "SELECT * FROM predicted"


def listen_fallback_counts(spark: SparkSession, root: str) -> DataFrame:
    return serving.listen_fallback_counts(predictions(spark, root))


LISTEN_FALLBACK_COUNTS_SQL = PREDICTED_LISTENS_CTE + """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, basis, count(*) AS n_listens, count(DISTINCT user_id) AS n_users
FROM predicted GROUP BY 1, 2
"""


def latest_recommendation(spark: SparkSession, root: str) -> DataFrame:
    writes = serving.recommendation_writes(common.prior_recs(spark, root), predictions(spark, root))
    return serving.latest_recommendation(writes)


# Every write of a current recommendation: published rows and listen predictions.
RECOMMENDATION_WRITES_CTE = PREDICTED_LISTENS_CTE + """
, writes AS (
  SELECT user_id, recommendation, seq, 'published' AS source FROM prior_recs
  UNION ALL SELECT user_id, predicted_next, seq, 'listen' FROM predicted
)
"""
LATEST_RECOMMENDATION_SQL = RECOMMENDATION_WRITES_CTE + """
SELECT user_id, recommendation, seq, source FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) AS r FROM writes) WHERE r = 1
"""


def recommendation_uptake(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per day, how often listeners played the track recommended to them just before."""
    pool = common.pool(spark, root)
    n = serving.pool_size(pool)
    listens = common.accepted(spark, root)
    preds = serving.predict_next(listens, common.prefs(spark, root), pool, common.first_default(spark, root), seed, pool_n=n)
    writes = serving.recommendation_writes(common.prior_recs(spark, root), preds)
    return serving.recommendation_uptake(listens, writes, bounds=common.event_seq_range(spark, root))


RECOMMENDATION_UPTAKE_SQL = RECOMMENDATION_WRITES_CTE + """
, stored AS (
  SELECT a.seq, a.ts, a.track_id,
         (SELECT w.recommendation FROM writes w WHERE w.user_id = a.user_id AND w.seq < a.seq
          ORDER BY w.seq DESC LIMIT 1) AS value
  FROM accepted a
)
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS listens,
       count(*) FILTER (WHERE coalesce(value, '') <> '') AS with_recommendation,
       count(*) FILTER (WHERE coalesce(value, '') <> '' AND value = track_id) AS matched,
       count(*) FILTER (WHERE coalesce(value, '') <> '' AND value = track_id) / count(*) AS match_rate
FROM stored GROUP BY 1
"""


def responses(
    spark: SparkSession,
    root: str,
    seed: int = DEFAULT_SEED,
    published: bool = True,
    prefs: DataFrame | None = None,
    recs: DataFrame | None = None,
) -> DataFrame:
    pool = common.pool(spark, root, published)
    n = serving.pool_size(pool)
    preds = serving.predict_next(
        common.accepted(spark, root),
        common.prefs(spark, root) if prefs is None else prefs,
        pool,
        common.first_default(spark, root),
        seed,
        pool_n=n,
    )
    writes = serving.recommendation_writes(common.prior_recs(spark, root) if recs is None else recs, preds)
    return serving.serve_requests(
        common.requests(spark, root), writes, pool, seed, pool_n=n, bounds=common.event_seq_range(spark, root)
    )


def serve_recommendations(
    spark: SparkSession, root: str, seed: int = DEFAULT_SEED, published: bool = True, out: str | None = None
) -> DataFrame:
    """The answer to every lookup; hits, misses and fallbacks are written to the table ``counters`` beside the answers."""
    folder = common.run_folder(spark, "serve_recommendations", out)
    answers = common.published(spark, responses(spark, root, seed, published), "serve_recommendations", "answers", folder)
    common.published(spark, serving.serving_counters(answers), "serve_recommendations", "counters", folder)
    return answers


# Each request answered from the latest earlier write, else a pick from the ranking.
ANSWERED_REQUESTS_CTE = RECOMMENDATION_WRITES_CTE + f"""
, reqs AS (SELECT DISTINCT seq, ts, user_id FROM rec_requests),
stored AS (
  SELECT q.seq, q.ts, q.user_id,
         (SELECT w.recommendation FROM writes w WHERE w.user_id = q.user_id AND w.seq < q.seq
          ORDER BY w.seq DESC LIMIT 1) AS value
  FROM reqs q
), answered AS (
  SELECT s.seq, s.ts, s.user_id,
         CASE WHEN coalesce(s.value, '') <> '' THEN s.value ELSE r.track_id END AS recommendation,
         coalesce(s.value, '') <> '' AS cache_hit
  FROM stored s LEFT JOIN ranking r ON coalesce(s.value, '') = ''
       AND r.rank = {hash_sql(DEFAULT_SEED, serving.REQUEST_PICK, 's.user_id', 's.seq')} % (SELECT count(*) FROM ranking) + 1
)
"""
SERVE_RECOMMENDATIONS_SQL = ANSWERED_REQUESTS_CTE + "SELECT seq, ts, user_id, recommendation, cache_hit, NOT cache_hit AS fallback_used FROM answered"


def serving_counters(spark: SparkSession, root: str) -> DataFrame:
    return serving.serving_counters(responses(spark, root))


SERVING_COUNTERS_SQL = ANSWERED_REQUESTS_CTE + """
SELECT count(*) FILTER (WHERE cache_hit) AS cache_hits, count(*) FILTER (WHERE NOT cache_hit) AS cache_misses,
       count(*) FILTER (WHERE NOT cache_hit) AS fallbacks_used FROM answered
"""


def daily_serving_counters(spark: SparkSession, root: str) -> DataFrame:
    return serving.daily_serving_counters(responses(spark, root)).select(
        "day", "requests", "cache_hits", "cache_misses", "hit_rate", "users"
    )


DAILY_SERVING_COUNTERS_SQL = ANSWERED_REQUESTS_CTE + """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS requests, count(*) FILTER (WHERE cache_hit) AS cache_hits,
       count(*) FILTER (WHERE NOT cache_hit) AS cache_misses,
       count(*) FILTER (WHERE cache_hit) / count(*) AS hit_rate, count(DISTINCT user_id) AS users
FROM answered GROUP BY 1
"""


def recent_history(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    return hist.recent_history(common.accepted(spark, root), limit)


RECENT_HISTORY_SQL = CLASSIFIED_LISTENS_CTE + """
SELECT user_id, list(track_id ORDER BY seq DESC) AS history FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) AS r FROM accepted) WHERE r <= 100
GROUP BY user_id
"""


def merge_history_snapshot(spark: SparkSession, root: str, limit: int = 100, out: str | None = None) -> DataFrame:
    """Stored histories with the new listens in front, published as a snapshot; the stored ones stay as they are."""
    merged = hist.merge_history(common.accepted(spark, root), read_table(spark, root, "history_snapshot"), limit)
    return common.published(spark, merged, "merge_history_snapshot", "history", out)


MERGE_HISTORY_SNAPSHOT_SQL = CLASSIFIED_LISTENS_CTE + """
, fresh AS (
  SELECT user_id, list(track_id ORDER BY seq DESC) AS new_tracks FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) AS r FROM accepted) WHERE r <= 100
  GROUP BY user_id
)
SELECT coalesce(f.user_id, h.user_id) AS user_id,
       list_slice(list_concat(coalesce(f.new_tracks, []), coalesce(h.tracks, [])), 1, 100) AS history
FROM fresh f FULL OUTER JOIN history_snapshot h ON h.user_id = f.user_id
"""


def history_lookup(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    return hist.history_at_requests(
        common.requests(spark, root),
        common.accepted(spark, root),
        read_table(spark, root, "history_snapshot"),
        limit,
        bounds=common.event_seq_range(spark, root),
    )


HISTORY_LOOKUP_SQL = CLASSIFIED_LISTENS_CTE + """
, reqs AS (SELECT DISTINCT seq, user_id FROM rec_requests),
before AS (
  SELECT q.seq, a.track_id, a.seq AS lseq,
         row_number() OVER (PARTITION BY q.seq ORDER BY a.seq DESC) AS r
  FROM reqs q JOIN accepted a ON a.user_id = q.user_id AND a.seq < q.seq
), recent AS (SELECT seq, list(track_id ORDER BY lseq DESC) AS tracks FROM before WHERE r <= 100 GROUP BY seq)
SELECT q.seq, q.user_id,
       list_slice(list_concat(coalesce(recent.tracks, []), coalesce(h.tracks, [])), 1, 100) AS history
FROM reqs q LEFT JOIN recent ON recent.seq = q.seq LEFT JOIN history_snapshot h ON h.user_id = q.user_id
"""


def seed_current_recs(spark: SparkSession, root: str) -> DataFrame:
    return serving.seed_current_recs(common.prefs(spark, root))


SEED_CURRENT_RECS_SQL = "SELECT user_id, tracks[1] AS recommendation, seq FROM prior_prefs WHERE len(tracks) > 0"


def _publish_seq(df: DataFrame) -> int:
    top = df.agg(F.max("seq").alias("m")).first()["m"]
    return (top or 0) + 1


def upsert_current_recs(spark: SparkSession, root: str, publish_seq: int | None = None, out: str | None = None) -> DataFrame:
    """Current recommendations with the heads of newly published lists, as a new snapshot."""
    old = common.prior_recs(spark, root).select("user_id", "recommendation", "seq")
    seq = publish_seq if publish_seq is not None else _publish_seq(old)
    new = rt.best_rated_lists(read_table(spark, root, "user_ratings")).select(
        "user_id", F.element_at("tracks", 1).alias("recommendation"), F.lit(seq).cast("bigint").alias("seq")
    )
    return common.published(spark, serving.upsert_by_user(old, new), "upsert_current_recs", "current_rec", out)


UPSERT_CURRENT_RECS_SQL = BEST_RATED_LISTS_CTE + """
SELECT user_id, recommendation, seq FROM prior_recs WHERE user_id NOT IN (SELECT user_id FROM lists)
UNION ALL
SELECT user_id, tracks[1], (SELECT max(seq) + 1 FROM prior_recs) FROM lists
"""


def republish_preferences(spark: SparkSession, root: str, publish_seq: int | None = None, out: str | None = None) -> DataFrame:
    """Published lists with newly scored users replaced, as a new snapshot."""
    old = common.prefs(spark, root).select("user_id", "tracks", "seq")
    seq = publish_seq if publish_seq is not None else _publish_seq(old)
    new = rt.best_rated_lists(read_table(spark, root, "user_ratings")).withColumn("seq", F.lit(seq).cast("bigint"))
    return common.published(spark, serving.upsert_by_user(old, new), "republish_preferences", "prefs", out)


REPUBLISH_PREFERENCES_SQL = BEST_RATED_LISTS_CTE + """
SELECT user_id, tracks, seq FROM prior_prefs WHERE user_id NOT IN (SELECT user_id FROM lists)
UNION ALL
SELECT user_id, tracks, (SELECT max(seq) + 1 FROM prior_prefs) FROM lists
"""
