"""Plan shape: no pairwise joins, and hot-key operators spread over buckets instead of one partition."""

import re

import pytest
from pyspark.sql import functions as F

from cadenza.operators import bootstrap, history
from cadenza.plans import access_log, catalog_jobs, erasure, listening, serving_jobs

# Jobs whose plans are built from DataFrame operators only (the model jobs use
# MLlib's blocked scoring, which pairs factor blocks by design).
JOBS = [
    listening.validate_listens, listening.track_play_counts, listening.top_tracks_by_plays,
    listening.daily_active_listeners, listening.late_listens, listening.listening_sessions,
    listening.genre_play_counts, listening.user_top_tracks, listening.unknown_track_listens,
    listening.next_track_accuracy, listening.plays_by_country_plan, listening.listener_activity,
    listening.cold_users, listening.recommendation_coverage, listening.prefs_unknown_tracks,
    catalog_jobs.publish_popularity_ranking, catalog_jobs.fallback_picks, catalog_jobs.sample_tracks,
    catalog_jobs.bootstrap_ratings, catalog_jobs.track_rating_prior,
    serving_jobs.predict_next, serving_jobs.responses, serving_jobs.history_lookup,
    serving_jobs.latest_recommendation, serving_jobs.merge_history_snapshot, serving_jobs.recommendation_uptake,
    access_log.request_stats, access_log.slowest_requests,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_pairwise_joins(spark, sf01, job):
    plan = _plan(job(spark, sf01))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("job", [listening.listening_sessions, serving_jobs.responses, listening.next_track_accuracy])
def test_hot_user_windows_are_bucketed(spark, sf01, job):
    plan = _plan(job(spark, sf01))
    # Every per-row window over the events is partitioned by user and bucket.
    assert "hashpartitioning(user_id" in plan
    assert "_hour" in plan or "_bucket" in plan


def test_only_heads_of_lists_travel_with_listens(spark, sf01):
    joined = _plan(serving_jobs.predict_next(spark, sf01)).split("FileScan")
    assert any("slice(tracks" in part for part in joined)


def test_sketches_of_listeners_start_small(spark, sf01):
    plan = _plan(listening.approx_listeners_per_track(spark, sf01))
    # Buffers of full size for every track would come from a plain HashAggregate.
    assert "ObjectHashAggregate" in plan and "approx_count_distinct" not in plan


def test_bodies_are_parsed_once_when_users_are_erased(spark, sf01):
    users = spark.createDataFrame([("U7",)], "user_id string")
    plan = erasure.without_users(spark, sf01, users)["listen_log"]._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if re.search(r"\bFilter\b", line) and "parse_json" in line.lower()]


def test_stored_histories_only_meet_requests_that_see_them(spark):
    listens = spark.createDataFrame([(s, "U1", f"T{s}") for s in range(1, 8)], "seq long, user_id string, track_id string")
    requests = spark.createDataFrame([(s, u) for s in range(1, 10) for u in ("U1", "U2", "U3")], "seq long, user_id string")
    stored = spark.createDataFrame([("U1", list("ABCDE")), ("U2", list("FG"))], "user_id string, tracks array<string>")
    found = history.history_at_requests(requests, listens, stored, limit=3)
    for r in found.collect():
        heard = [f"T{s}" for s in range(7, 0, -1) if s < r.seq] if r.user_id == "U1" else []
        assert r.history == (heard + {"U1": list("ABCDE"), "U2": list("FG")}.get(r.user_id, []))[:3]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Join LeftOuter, \(user_id#\d+ = user_id#\d+\)", plan)


def test_draws_of_starter_ratings_are_not_sent_to_all_executors(spark):
    """They are many more than the users they are drawn for, which Spark doesn't see in its estimates."""
    users = spark.range(500).select(F.concat(F.lit("U"), "id").alias("user_id")).coalesce(1)
    catalog = spark.range(900).select(F.col("id").alias("src_pos"), F.concat(F.lit("T"), "id").alias("id"))
    drawn = bootstrap.sample_catalog_rows(users, catalog)
    assert drawn.dropDuplicates(["user_id", "src_pos"]).count() == drawn.count() >= 2500
    assert not re.search(r"BroadcastHashJoin \[_pos", _plan(drawn))
    assert users.rdd.getNumPartitions() == 1 and "RoundRobinPartitioning(8)" in _plan(drawn)
