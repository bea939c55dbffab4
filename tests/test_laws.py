"""Laws for jobs without an exact SQL statement: sketches, samples, draws and published state."""

import json
import math

import numpy as np
from pyspark.sql import functions as F

from cadenza.operators import bootstrap, plays
from cadenza.plans import access_log, catalog_jobs, common, feedback, listening, publishing, serving_jobs
from cadenza.sources import snapshots as snap
from cadenza.sources.tables import read_table
from tests.conftest import spark_rows


def test_approx_listeners_within_bounds(spark, sf01):
    approx = {r["track_id"]: (r["plays"], r["listeners_est"]) for r in listening.approx_listeners_per_track(spark, sf01).collect()}
    exact = {r["track_id"]: (r["plays"], r["listeners"]) for r in listening.track_play_counts(spark, sf01).collect()}
    assert approx.keys() == exact.keys()
    errors = []
    for t, (plays_, listeners) in exact.items():
        assert approx[t][0] == plays_
        err = abs(approx[t][1] - listeners) / listeners
        errors.append(err)
        if listeners >= 1000:
            assert err <= 0.05
    assert np.mean(np.array(errors) <= 0.05) >= 0.95


def test_heavy_hitters_bounds(spark, sf01):
    exact = {r["track_id"]: r["plays"] for r in listening.track_play_counts(spark, sf01).collect()}
    total = sum(exact.values())
    got = {r["track_id"]: r["plays_est"] for r in listening.heavy_hitter_tracks(spark, sf01).collect()}
    for t, n in exact.items():
        if n >= 0.01 * total:
            assert t in got
        if n < 0.009 * total:
            assert t not in got
    for t, est in got.items():
        assert est <= exact[t] and exact[t] - est <= 0.001 * total


def test_heavy_hitters_over_several_tasks(spark):
    rows = [(f"T{i % 50}" if i % 3 else "HOT",) for i in range(6000)]
    df = spark.createDataFrame(rows, "track_id string").repartition(4)
    got = {r["track_id"]: r["plays_est"] for r in plays.heavy_hitter_tracks(df, share=0.2).collect()}
    assert got == {"HOT": 2000}


def test_listen_sample_size_and_repeatability(spark, sf01):
    accepted = common.accepted(spark, sf01)
    n = accepted.count()
    a = listening.listen_sample(spark, sf01)
    b = plays.listen_sample(accepted.repartition(5), 0.01, 42)
    assert sorted(r["seq"] for r in a.collect()) == sorted(r["seq"] for r in b.collect())
    k = a.count()
    assert abs(k - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99)
    assert a.join(accepted, "seq", "left_anti").count() == 0


def test_latency_quantiles_rank_bounds(spark, sf01):
    log = read_table(spark, sf01, "http_requests").select("endpoint", "duration_ms").toPandas()
    for r in access_log.endpoint_latency_quantiles(spark, sf01).collect():
        group = log[log["endpoint"].isna()] if r["endpoint"] is None else log[log["endpoint"] == r["endpoint"]]
        values = np.sort(group["duration_ms"].to_numpy())
        n = len(values)
        assert r["requests"] == n
        assert r["p50_ms"] <= r["p95_ms"] <= r["p99_ms"]
        for q, v in ((0.5, r["p50_ms"]), (0.95, r["p95_ms"]), (0.99, r["p99_ms"])):
            assert v in set(values.tolist())
            lo = np.searchsorted(values, v, side="left")
            hi = np.searchsorted(values, v, side="right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_split_share_and_pairs_together(spark, sf01):
    split = feedback.train_test_split(spark, sf01)
    sides = split.groupBy("user_id", "track_id").agg(F.countDistinct("side").alias("n"))
    assert sides.filter(F.col("n") > 1).count() == 0
    big = spark.range(20000).select(F.concat(F.lit("U"), F.col("id").cast("string")).alias("user_id"), F.lit("T").alias("track_id"), F.lit(1.0).cast("float").alias("rating"))
    from cadenza.operators.ratings import split_side

    share = split_side(big).filter(F.col("side") == "train").count() / 20000
    assert abs(share - 0.8) <= 0.01


def test_sample_tracks_laws(spark, sf01):
    draws = catalog_jobs.sample_tracks(spark, sf01)
    n_catalog = read_table(spark, sf01, "track_catalog").count()
    per_user = draws.groupBy("user_id").agg(F.count(F.lit(1)).alias("k"), F.countDistinct("src_pos").alias("d"))
    stats = per_user.agg(F.min("k"), F.max("k"), F.sum(F.when(F.col("k") != F.col("d"), 1).otherwise(0))).first()
    assert stats[0] >= 5 and stats[1] <= min(15, n_catalog) and stats[2] == 0
    assert per_user.count() == read_table(spark, sf01, "listeners").count()
    again = bootstrap.sample_catalog_rows(read_table(spark, sf01, "listeners").repartition(3), read_table(spark, sf01, "track_catalog"))
    assert spark_rows(draws) == spark_rows(again)


def test_sample_small_catalogs(spark):
    users = spark.createDataFrame([(f"U{i}",) for i in range(30)], "user_id string")
    three = spark.createDataFrame([(i, f"T{i}") for i in range(3)], "src_pos bigint, id string")
    got = bootstrap.sample_catalog_rows(users, three).groupBy("user_id").agg(F.countDistinct("src_pos").alias("d"))
    assert {r["d"] for r in got.collect()} == {3}
    big = spark.createDataFrame([(i, f"T{i}") for i in range(1000)], "src_pos bigint, id string")
    ks = bootstrap.sample_catalog_rows(users, big).groupBy("user_id").agg(F.count(F.lit(1)).alias("k"), F.countDistinct("src_pos").alias("d"))
    assert all(5 <= r["k"] <= 15 and r["k"] == r["d"] for r in ks.collect())


def test_bootstrap_rating_laws(spark, sf01):
    ratings = catalog_jobs.bootstrap_ratings(spark, sf01)
    pop = read_table(spark, sf01, "track_catalog").groupBy("id").agg(F.min_by("popularity", "src_pos").alias("p"))
    joined = ratings.join(pop, ratings.track_id == pop.id)
    diff = F.col("rating") - F.least(F.col("p") / 20.0, F.lit(3.0))
    bad = joined.filter((diff < -1e-5) | (diff >= 2.0 + 1e-5) | F.col("p").isNull()).count()
    assert bad == 0
    listeners = read_table(spark, sf01, "listeners").select("user_id")
    assert ratings.join(listeners, "user_id", "left_anti").count() == 0


def test_fallback_picks_uniform(spark, sf01):
    picks = catalog_jobs.fallback_picks(spark, sf01)
    ranking = catalog_jobs.publish_popularity_ranking(spark, sf01)
    assert picks.filter(F.col("pick").isNull()).count() == 0
    assert picks.join(ranking.withColumnRenamed("track_id", "pick"), "pick", "left_anti").count() == 0
    assert spark_rows(picks) == spark_rows(catalog_jobs.fallback_picks(spark, sf01))


def test_key_value_round_trip(spark, sf01, out_dir):
    entries = {r["key"]: r["value"] for r in publishing.export_key_values(spark, sf01).collect()}
    catalog = read_table(spark, sf01, "track_catalog").orderBy("src_pos").collect()
    records = json.loads(entries["all_tracks"])
    assert len(records) == len(catalog)
    assert records[0] == {"id": catalog[0]["id"], "name": catalog[0]["name"], "artist": catalog[0]["artists"], "album": catalog[0]["album"], "genre": catalog[0]["genre"]}
    ranking = [r["track_id"] for r in catalog_jobs.publish_popularity_ranking(spark, sf01).orderBy("rank").collect()]
    assert json.loads(entries["fallback_tracks"]) == ranking
    restored = publishing.restore_from_key_values(spark, sf01, out_dir)
    prefs = read_table(spark, sf01, "prior_prefs").select("user_id", F.col("tracks").alias("prefs"))
    recs = read_table(spark, sf01, "prior_recs").select("user_id", "recommendation")
    hist = read_table(spark, sf01, "history_snapshot").select("user_id", F.col("tracks").alias("history"))
    expected = prefs.join(recs, "user_id", "full").join(hist, "user_id", "full").select("user_id", "prefs", "recommendation", "history")
    assert spark_rows(restored) == spark_rows(expected)
    assert snap.read_latest(spark, out_dir, "unparsed").count() == 0


def test_restore_reports_bad_values(spark):
    from cadenza.sources.key_values import restore_state

    entries = spark.createDataFrame(
        [("prefs:U1", '["T1","T2"]'), ("prefs:U:2", "not json"), ("rec:U1", "T1"), ("history:U3", "[]")], "key string, value string"
    )
    state, bad = restore_state(entries)
    got = {r["user_id"]: (r["prefs"], r["recommendation"], r["history"]) for r in state.collect()}
    assert got == {"U1": (["T1", "T2"], "T1", None), "U:2": (None, None, None), "U3": (None, None, [])}
    assert [r["key"] for r in bad.collect()] == ["prefs:U:2"]


def test_merge_listen_batches_equals_validated(spark, sf01, out_dir):
    merged = publishing.merge_listen_batches(spark, sf01, out=out_dir)
    expected = listening.validate_listens(spark, sf01).withColumn("day", F.to_date("ts"))
    assert spark_rows(merged) == spark_rows(expected)
    other = publishing.merge_listen_batches(spark, sf01, cuts=[177300000000000000], out=out_dir + "2")
    assert spark_rows(other) == spark_rows(expected)


def test_record_listens_tables(spark, sf01, out_dir):
    preds = publishing.record_listens(spark, sf01, out=out_dir)
    assert spark_rows(preds) == spark_rows(serving_jobs.predict_next(spark, sf01).drop("basis"))
    history = snap.read_latest(spark, out_dir, "history")
    assert spark_rows(history) == spark_rows(serving_jobs.merge_history_snapshot(spark, sf01))
    current = snap.read_latest(spark, out_dir, "current_rec")
    assert spark_rows(current) == spark_rows(serving_jobs.latest_recommendation(spark, sf01))
    quarantine = snap.read_latest(spark, out_dir, "quarantine", "seq BIGINT, ts TIMESTAMP, body STRING, reason STRING")
    assert spark_rows(quarantine) == spark_rows(listening.quarantine_listens(spark, sf01))


def test_incremental_equals_one_run(spark, sf01, out_dir):
    history = serving_jobs.merge_history_snapshot(spark, sf01)
    current = serving_jobs.latest_recommendation(spark, sf01).select("user_id", "recommendation")
    expected = history.join(current, "user_id", "full").select("user_id", "history", "recommendation")
    got = publishing.incremental_record_listens(spark, sf01, out=out_dir)
    assert spark_rows(got) == spark_rows(expected)
    # A rerun over the same folder skips the committed ranges and changes nothing.
    again = publishing.incremental_record_listens(spark, sf01, out=out_dir)
    assert spark_rows(again) == spark_rows(expected)


def test_snapshot_readers_see_complete_versions(spark, sf01, out_dir):
    report = publishing.snapshot_visibility(spark, sf01, out=out_dir).collect()
    for r in report:
        assert r["visible"] == (r["version"] == 2)
        assert r["complete"] == (r["version"] < 3)
    got = publishing.read_published_prefs(spark, sf01, out=out_dir + "p")
    assert spark_rows(got) == spark_rows(read_table(spark, sf01, "prior_prefs").select("user_id", "tracks"))
    assert snap.read_latest(spark, out_dir + "none", "prefs").count() == 0


def test_sessions_laws(spark, sf01):
    sessions = listening.listening_sessions(spark, sf01)
    total = sessions.agg(F.sum("plays")).first()[0]
    assert total == common.accepted(spark, sf01).count()
    from pyspark.sql import Window

    w = Window.partitionBy("user_id").orderBy("start_ts")
    overlaps = sessions.withColumn("prev_end", F.lag("end_ts").over(w)).filter(F.col("prev_end") >= F.col("start_ts")).count()
    assert overlaps == 0


def test_genre_normalization_laws(spark, sf01):
    rows = listening.genre_play_counts(spark, sf01).collect()
    assert sum(r["plays"] for r in rows) == common.accepted(spark, sf01).count()
    assert all(r["genre"] == r["genre"].strip().lower() and r["genre"] for r in rows)


def test_coverage_counts(spark, sf01):
    row = listening.recommendation_coverage(spark, sf01).first()
    assert row["catalog_tracks"] == read_table(spark, sf01, "track_catalog").select("id").distinct().count()
    assert 0 <= row["coverage"] <= 1 and 0 < row["top_share"] <= 1
