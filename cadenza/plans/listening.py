"""Jobs over the listen log: validation, play analytics, sessions and published-list checks.

Each job takes ``(spark, root)`` where ``root`` holds the input tables.
The ``*_SQL`` constants state the same results in plain SQL over the raw
tables (DuckDB dialect) and serve as independent checks in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import listens as lz
from cadenza.operators import plays
from cadenza.operators import serving
from cadenza.operators.catalog import first_rows
from cadenza.functions.hashing import TWO_POW_32, hash_sql
from cadenza.plans import common
from cadenza.sources.tables import read_table

# Listen-body classification in SQL: JSON object bodies whose user_id and
# track_id are strings or numbers are accepted; others get a reason.
_ID_TYPES = "('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"
CLASSIFIED_LISTENS_CTE = f"""
WITH raw_events AS (SELECT DISTINCT seq, ts, body FROM listen_log),
objects AS (
  SELECT seq, ts, body,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_object
  FROM raw_events
),
typed AS (
  SELECT seq, ts, body, is_object,
         CASE WHEN is_object THEN json_type(body, '$.user_id') END AS ut,
         CASE WHEN is_object THEN json_type(body, '$.track_id') END AS tt
  FROM objects
),
classified AS (
  SELECT seq, ts, body, is_object,
         CASE WHEN ut IN {_ID_TYPES} THEN json_extract_string(body, '$.user_id') END AS user_id,
         CASE WHEN tt IN {_ID_TYPES} THEN json_extract_string(body, '$.track_id') END AS track_id,
         CASE WHEN NOT is_object THEN 'malformed'
              WHEN ut IS NULL OR tt IS NULL THEN 'missing_field'
              WHEN ut NOT IN {_ID_TYPES} OR tt NOT IN {_ID_TYPES} THEN 'bad_value' END AS reason
  FROM typed
),
accepted AS (SELECT seq, ts, user_id, track_id FROM classified WHERE reason IS NULL)
"""


def parse_listens(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct event with the IDs its body names (NULL when unusable)."""
    return lz.parse_listens(read_table(spark, root, "listen_log"))


PARSE_LISTENS_SQL = CLASSIFIED_LISTENS_CTE + "SELECT seq, ts, is_object, user_id, track_id FROM classified"


def validate_listens(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Accepted listens, typed and deduplicated by seq; both they and the rejected events are written below one folder."""
    folder = common.run_folder(spark, "validate_listens", out)
    rejected = lz.quarantined_listens(read_table(spark, root, "listen_log"))
    common.published(spark, rejected, "validate_listens", "quarantine", folder)
    return common.published(spark, common.accepted(spark, root), "validate_listens", "listens", folder)


VALIDATE_LISTENS_SQL = CLASSIFIED_LISTENS_CTE + "SELECT seq, ts, user_id, track_id FROM accepted"


def quarantine_listens(spark: SparkSession, root: str) -> DataFrame:
    """Rejected events with their raw body and the first reason that applies."""
    return lz.quarantined_listens(read_table(spark, root, "listen_log"))


QUARANTINE_LISTENS_SQL = CLASSIFIED_LISTENS_CTE + "SELECT seq, ts, body, reason FROM classified WHERE reason IS NOT NULL"


def reject_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    return lz.reject_reason_summary(read_table(spark, root, "listen_log"))


REJECT_REASON_SUMMARY_SQL = CLASSIFIED_LISTENS_CTE + """
, per_day AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, reason FROM classified)
SELECT day, reason, count(*) AS n_rejected,
       count(*) / (SELECT count(*) FROM per_day d WHERE d.day = p.day) AS share
FROM per_day p WHERE reason IS NOT NULL GROUP BY day, reason
"""


def track_play_counts(spark: SparkSession, root: str) -> DataFrame:
    return plays.track_play_counts(common.accepted(spark, root))


TRACK_PLAY_COUNTS_SQL = CLASSIFIED_LISTENS_CTE + """
SELECT track_id, count(*) AS plays, count(DISTINCT user_id) AS listeners, min(ts) AS first_ts, max(ts) AS last_ts
FROM accepted GROUP BY track_id
"""


def top_tracks_by_plays(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return plays.top_tracks_by_plays(common.accepted(spark, root), first_rows(common.catalog(spark, root)), k)


TOP_TRACKS_BY_PLAYS_SQL = CLASSIFIED_LISTENS_CTE + """
, counts AS (SELECT track_id, count(*) AS plays FROM accepted GROUP BY track_id),
first_names AS (SELECT id, name FROM (SELECT id, name, row_number() OVER (PARTITION BY id ORDER BY src_pos) AS r FROM track_catalog) WHERE r = 1),
ranked AS (SELECT row_number() OVER (ORDER BY plays DESC, track_id) AS rank, track_id, plays FROM counts)
SELECT rank, track_id, plays, name FROM ranked LEFT JOIN first_names ON id = track_id WHERE rank <= 10
"""


def daily_active_listeners(spark: SparkSession, root: str) -> DataFrame:
    return plays.daily_active_listeners(common.accepted(spark, root))


DAILY_ACTIVE_LISTENERS_SQL = CLASSIFIED_LISTENS_CTE + """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(DISTINCT user_id) AS listeners, count(*) AS plays,
       count(DISTINCT track_id) AS tracks
FROM accepted GROUP BY 1
"""


def approx_listeners_per_track(spark: SparkSession, root: str) -> DataFrame:
    return plays.approx_listeners_per_track(common.accepted(spark, root))


def heavy_hitter_tracks(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    return plays.heavy_hitter_tracks(common.accepted(spark, root), share)


def late_listens(spark: SparkSession, root: str, allowance_seconds: int = 300) -> DataFrame:
    return plays.late_listens(
        common.accepted(spark, root), allowance_seconds, bounds=common.event_seq_range(spark, root)
    )


LATE_LISTENS_SQL = CLASSIFIED_LISTENS_CTE + """
, highs AS (
  SELECT seq, ts, user_id,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_ts
  FROM accepted
)
SELECT seq, ts, user_id, high_ts,
       CAST(floor((epoch_us(high_ts) - epoch_us(ts)) / 1000000) AS BIGINT) AS lag_seconds
FROM highs WHERE epoch_us(high_ts) - epoch_us(ts) > 300 * 1000000
"""


def listening_sessions(spark: SparkSession, root: str, gap_seconds: int = 1800) -> DataFrame:
    return plays.listening_sessions(common.accepted(spark, root), gap_seconds)


LISTENING_SESSIONS_SQL = CLASSIFIED_LISTENS_CTE + """
, ordered AS (
  SELECT user_id, ts, track_id,
         lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) AS prev_ts, seq
  FROM accepted
), flagged AS (
  SELECT *, CASE WHEN prev_ts IS NULL OR epoch_us(ts) - epoch_us(prev_ts) > 1800 * 1000000 THEN 1 ELSE 0 END AS is_start
  FROM ordered
), numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY user_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS session_no
  FROM flagged
)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS plays, count(DISTINCT track_id) AS distinct_tracks
FROM numbered GROUP BY user_id, session_no
"""


def genre_play_counts(spark: SparkSession, root: str) -> DataFrame:
    return plays.genre_play_counts(common.accepted(spark, root), first_rows(common.catalog(spark, root)))


GENRE_PLAY_COUNTS_SQL = CLASSIFIED_LISTENS_CTE + """
, first_genre AS (
  SELECT id, genre FROM (SELECT id, genre, row_number() OVER (PARTITION BY id ORDER BY src_pos) AS r FROM track_catalog) WHERE r = 1
), labelled AS (
  SELECT a.user_id,
         CASE WHEN g.genre IS NULL OR regexp_replace(g.genre, '^\\s+|\\s+$', '', 'g') = '' THEN 'unknown'
              ELSE lower(regexp_replace(g.genre, '^\\s+|\\s+$', '', 'g')) END AS genre
  FROM accepted a LEFT JOIN first_genre g ON g.id = a.track_id
)
SELECT genre, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM labelled GROUP BY genre
"""


def user_top_tracks(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return plays.user_top_tracks(common.accepted(spark, root), k)


USER_TOP_TRACKS_SQL = CLASSIFIED_LISTENS_CTE + """
, counts AS (SELECT user_id, track_id, count(*) AS plays FROM accepted GROUP BY 1, 2),
ranked AS (SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, track_id) AS INTEGER) AS rank,
                  track_id, plays FROM counts)
SELECT * FROM ranked WHERE rank <= 3
"""


def unknown_track_listens(spark: SparkSession, root: str) -> DataFrame:
    return plays.unknown_track_listens(common.accepted(spark, root), common.catalog(spark, root))


UNKNOWN_TRACK_LISTENS_SQL = CLASSIFIED_LISTENS_CTE + """
SELECT track_id, count(*) AS n_listens, count(DISTINCT user_id) AS n_users, min(seq) AS first_seq
FROM accepted WHERE track_id NOT IN (SELECT id FROM track_catalog) GROUP BY track_id
"""


def event_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    return lz.redeliveries(read_table(spark, root, "listen_log"), "listen_log").unionByName(
        lz.redeliveries(read_table(spark, root, "rec_requests"), "rec_requests")
    )


EVENT_REDELIVERIES_SQL = """
SELECT 'listen_log' AS source, seq, count(*) AS copies FROM listen_log GROUP BY seq HAVING count(*) >= 2
UNION ALL
SELECT 'rec_requests' AS source, seq, count(*) AS copies FROM rec_requests GROUP BY seq HAVING count(*) >= 2
"""


def listen_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return plays.listen_sample(common.accepted(spark, root), fraction, seed)


LISTEN_SAMPLE_SQL = CLASSIFIED_LISTENS_CTE + f"""
SELECT seq, ts, user_id, track_id FROM accepted
WHERE ({hash_sql(42, 'sample', 'seq')} % {TWO_POW_32}) / {float(TWO_POW_32)} < 0.01
"""


def next_track_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return plays.next_track_accuracy(
        common.accepted(spark, root), common.prefs(spark, root), bounds=common.event_seq_range(spark, root)
    )


NEXT_TRACK_ACCURACY_SQL = CLASSIFIED_LISTENS_CTE + """
, mine AS (
  SELECT a.user_id, a.seq, a.track_id, p.tracks,
         lead(a.track_id) OVER (PARTITION BY a.user_id ORDER BY a.seq) AS next_track
  FROM accepted a JOIN prior_prefs p ON p.user_id = a.user_id AND len(p.tracks) > 0
)
SELECT user_id, count(*) AS predictions,
       count(*) FILTER (WHERE next_track = tracks[1]) AS hits,
       count(*) FILTER (WHERE list_contains(tracks, next_track)) AS in_list,
       count(*) FILTER (WHERE next_track = tracks[1]) / count(*) AS hit_rate
FROM mine WHERE next_track IS NOT NULL GROUP BY user_id
"""


def track_successors(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """What listeners most often play right after each track, to recommend by what was just heard."""
    return plays.track_successors(common.accepted(spark, root), k, bounds=common.event_seq_range(spark, root))


TRACK_SUCCESSORS_SQL = CLASSIFIED_LISTENS_CTE + """
, followed AS (
  SELECT track_id, lead(track_id) OVER (PARTITION BY user_id ORDER BY seq) AS next_track_id FROM accepted
), pairs AS (
  SELECT track_id, next_track_id, count(*) AS plays FROM followed WHERE next_track_id IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT track_id, CAST(row_number() OVER (PARTITION BY track_id ORDER BY plays DESC, next_track_id) AS INTEGER) AS rank,
         next_track_id, plays FROM pairs
)
SELECT * FROM ranked WHERE rank <= 10
"""


def plays_by_country_plan(spark: SparkSession, root: str) -> DataFrame:
    return serving.plays_by_country_plan(common.accepted(spark, root), read_table(spark, root, "listeners"))


PLAYS_BY_COUNTRY_PLAN_SQL = CLASSIFIED_LISTENS_CTE + """
SELECT CAST(timezone('UTC', a.ts) AS DATE) AS day, coalesce(l.country, 'unknown') AS country,
       CASE WHEN l.user_id IS NULL THEN 'unknown' ELSE l.plan END AS plan,
       count(*) AS plays, count(DISTINCT a.user_id) AS listeners
FROM accepted a LEFT JOIN listeners l ON l.user_id = a.user_id GROUP BY 1, 2, 3
"""


def listener_activity(spark: SparkSession, root: str) -> DataFrame:
    return serving.listener_activity(
        read_table(spark, root, "listeners"),
        common.accepted(spark, root),
        common.requests(spark, root),
        common.prefs(spark, root),
        common.prior_recs(spark, root),
    )


LISTENER_ACTIVITY_SQL = CLASSIFIED_LISTENS_CTE + """
, reqs AS (SELECT DISTINCT seq, ts, user_id FROM rec_requests),
lc AS (SELECT user_id, count(*) AS n, max(ts) AS last_ts FROM accepted GROUP BY 1),
rc AS (SELECT user_id, count(*) AS n, max(ts) AS last_ts FROM reqs GROUP BY 1)
SELECT l.user_id, l.country, l.plan, coalesce(lc.n, 0) AS listens, coalesce(rc.n, 0) AS requests,
       CASE WHEN lc.last_ts IS NULL THEN rc.last_ts WHEN rc.last_ts IS NULL THEN lc.last_ts
            ELSE greatest(lc.last_ts, rc.last_ts) END AS last_event_ts,
       l.user_id IN (SELECT user_id FROM prior_prefs) AS has_prefs,
       l.user_id IN (SELECT user_id FROM prior_recs WHERE recommendation <> '') AS has_rec
FROM listeners l LEFT JOIN lc ON lc.user_id = l.user_id LEFT JOIN rc ON rc.user_id = l.user_id
"""


def cold_users(spark: SparkSession, root: str) -> DataFrame:
    return serving.cold_users(
        common.accepted(spark, root), common.requests(spark, root), common.prefs(spark, root), common.prior_recs(spark, root)
    )


COLD_USERS_SQL = CLASSIFIED_LISTENS_CTE + """
, reqs AS (SELECT DISTINCT seq, user_id FROM rec_requests),
ev AS (SELECT user_id, seq, 1 AS l FROM accepted UNION ALL SELECT user_id, seq, 0 AS l FROM reqs)
SELECT user_id, count(*) FILTER (WHERE l = 1) AS n_listens, count(*) FILTER (WHERE l = 0) AS n_requests,
       min(seq) AS first_seq
FROM ev WHERE user_id NOT IN (SELECT user_id FROM prior_prefs) AND user_id NOT IN (SELECT user_id FROM prior_recs)
GROUP BY user_id
"""


def recommendation_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Catalog reach and concentration of the published preference lists."""
    catalog_ids = common.catalog(spark, root).select(F.col("id").alias("track_id")).distinct()
    entries = common.prefs(spark, root).select(F.explode("tracks").alias("track_id"))
    per_track = entries.groupBy("track_id").agg(F.count(F.lit(1)).alias("n"))
    marked = per_track.join(catalog_ids.withColumn("_known", F.lit(True)), "track_id", "left")
    listed = marked.agg(
        F.count_if(F.col("_known").isNotNull()).alias("recommended_tracks"),
        F.count_if(F.col("_known").isNull()).alias("unknown_tracks"),
        F.sum("n").alias("_entries"),
        F.max("n").alias("_top"),
    )
    n_catalog = catalog_ids.count()
    return listed.select(
        F.lit(n_catalog).cast("bigint").alias("catalog_tracks"),
        "recommended_tracks",
        "unknown_tracks",
        F.when(F.col("catalog_tracks") > 0, F.col("recommended_tracks") / F.col("catalog_tracks"))
        .cast("double")
        .alias("coverage"),
        F.when(F.col("_entries") > 0, F.col("_top") / F.col("_entries")).cast("double").alias("top_share"),
    )


RECOMMENDATION_COVERAGE_SQL = """
WITH ids AS (SELECT DISTINCT id FROM track_catalog),
entries AS (SELECT unnest(tracks) AS track_id FROM prior_prefs),
per_track AS (SELECT track_id, count(*) AS n FROM entries GROUP BY 1)
SELECT (SELECT count(*) FROM ids) AS catalog_tracks,
       (SELECT count(*) FROM per_track WHERE track_id IN (SELECT id FROM ids)) AS recommended_tracks,
       (SELECT count(*) FROM per_track WHERE track_id NOT IN (SELECT id FROM ids)) AS unknown_tracks,
       CASE WHEN (SELECT count(*) FROM ids) > 0 THEN
         (SELECT count(*) FROM per_track WHERE track_id IN (SELECT id FROM ids)) / (SELECT count(*) FROM ids) END AS coverage,
       (SELECT max(n) FROM per_track) / (SELECT sum(n) FROM per_track) AS top_share
"""


def prefs_unknown_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Users whose published list names tracks missing from the catalog."""
    catalog_ids = common.catalog(spark, root).select(F.col("id").alias("track_id")).distinct()
    entries = common.prefs(spark, root).select("user_id", F.posexplode("tracks").alias("pos", "track_id"))
    unknown = entries.join(catalog_ids, "track_id", "left_anti")
    per_user = unknown.groupBy("user_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "track_id"))), lambda x: x["track_id"]).alias(
            "unknown"
        ),
        F.min("pos").alias("_first"),
    )
    return per_user.join(common.prefs(spark, root).select("user_id", "tracks"), "user_id").select(
        "user_id",
        F.size("tracks").cast("int").alias("n_entries"),
        F.size("unknown").cast("int").alias("n_unknown"),
        "unknown",
        (F.col("_first") == 0).alias("head_unknown"),
    )


PREFS_UNKNOWN_TRACKS_SQL = """
WITH entries AS (
  SELECT user_id, len(tracks) AS n, unnest(tracks) AS track_id, generate_subscripts(tracks, 1) AS pos FROM prior_prefs
), unknown AS (SELECT * FROM entries WHERE track_id NOT IN (SELECT id FROM track_catalog))
SELECT user_id, CAST(any_value(n) AS INTEGER) AS n_entries, CAST(count(*) AS INTEGER) AS n_unknown,
       list(track_id ORDER BY pos) AS unknown, min(pos) = 1 AS head_unknown
FROM unknown GROUP BY user_id
"""
