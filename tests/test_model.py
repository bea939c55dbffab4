"""Model invariants: non-negative factors, exact top-k, planted groups, holdout and training error."""

import numpy as np
from pyspark.sql import functions as F

from cadenza.operators import model as mdl
from cadenza.plans import feedback


def _planted(spark):
    rows = []
    for u in range(40):
        for t in range(30):
            same = (u < 20) == (t < 15)
            rows.append((f"U{u}", f"T{t}", 5.0 if same else 1.0))
    return spark.createDataFrame(rows, "user_id string, track_id string, rating float")


def test_planted_groups_are_recovered(spark):
    settings = mdl.ModelSettings(train_weight=1.0)
    prepared = mdl.prepare(_planted(spark), settings)
    model = mdl.fit(prepared, settings)
    top = mdl.top_k(model, prepared, 10).collect()
    for r in top:
        u, t = int(r["user_id"][1:]), int(r["track_id"][1:])
        assert (u < 20) == (t < 15)
    assert len(top) == 40 * 10
    factors = mdl.factors(model, prepared).collect()
    assert all(len(r["features"]) == 10 and min(r["features"]) >= 0 for r in factors)


def test_equal_tracks_come_in_id_order(spark):
    rows = [(f"U{u}", f"T{t:02}", 5.0 if (u < 20) == (t < 15) else 1.0) for u in range(40) for t in range(30)]
    settings = mdl.ModelSettings(train_weight=1.0)
    prepared = mdl.prepare(spark.createDataFrame(rows, "user_id string, track_id string, rating float"), settings)
    top = mdl.top_k(mdl.fit(prepared, settings), prepared, 10)
    by_score = {}
    for r in top.filter("user_id = 'U0'").collect():
        by_score.setdefault(r["predicted_rating"], []).append(r["track_id"])
    assert sum(map(len, by_score.values())) == 10
    if len(by_score) == 1:
        assert sorted(*by_score.values()) == [f"T{t:02}" for t in range(10)]


def test_top_k_equals_brute_force(spark, sf01):
    settings = mdl.ModelSettings()
    prepared = mdl.prepare(feedback._raw(spark, sf01), settings)
    model = mdl.fit(prepared, settings)
    f = {(r["kind"], r["id"]): np.array(r["features"], dtype=np.float64) for r in mdl.factors(model, prepared).collect()}
    users = {k[1]: v for k, v in f.items() if k[0] == "user"}
    tracks = {k[1]: v for k, v in f.items() if k[0] == "track"}
    names = sorted(tracks)
    matrix = np.stack([tracks[n] for n in names])
    top = {}
    for r in mdl.top_k(model, prepared, 10).collect():
        top.setdefault(r["user_id"], []).append((r["track_id"], r["predicted_rating"]))
    assert set(top) == set(users)
    for user, recs in list(top.items())[:200]:
        scores = matrix @ users[user]
        assert len(recs) == min(10, len(names))
        lowest = min(s for _, s in recs)
        for track, s in recs:
            assert abs(s - float(users[user] @ tracks[track])) <= 1e-4
        kept = {t for t, _ in recs}
        excluded_best = max((scores[i] for i, n in enumerate(names) if n not in kept), default=-np.inf)
        assert excluded_best <= lowest + 1e-4


def test_holdout_and_training_error(spark, sf01):
    row = feedback.holdout_rmse(spark, sf01).first()
    test_rows = feedback.train_test_split(spark, sf01).filter(F.col("side") == "test").count()
    assert row["n_scored"] + row["n_dropped"] == test_rows and row["rmse"] >= 0
    losses = [r["train_rmse"] for r in feedback.als_training_loss(spark, sf01).orderBy("iteration").collect()]
    assert len(losses) == 5 and min(losses) >= 0 and losses[-1] <= losses[0]


def test_planted_training_error_is_low(spark):
    settings = mdl.ModelSettings()
    prepared = mdl.prepare(_planted(spark), settings)
    model = mdl.fit(prepared, settings)
    assert mdl.train_rmse(model, prepared).first()["train_rmse"] < 1.0
    assert mdl.holdout_rmse(model, prepared).first()["rmse"] < 1.0


def test_score_pairs_drop_unseen(spark, sf01):
    pairs = feedback.score_pairs(spark, sf01)
    assert pairs.filter(F.col("predicted_rating").isNull() | F.isnan("predicted_rating")).count() == 0
    assert pairs.select("user_id", "track_id").distinct().count() == pairs.count()


def test_preference_lists_shape(spark, sf01):
    lists = feedback.preference_lists(spark, sf01)
    assert lists.filter((F.size("tracks") == 0) | (F.size("tracks") > 10)).count() == 0
    assert lists.filter(F.size(F.array_distinct("tracks")) != F.size("tracks")).count() == 0


def test_train_and_publish_upserts(spark, sf01, out_dir):
    from cadenza.plans import publishing
    from cadenza.sources import snapshots as snap
    from cadenza.sources.tables import read_table

    lists = publishing.train_and_publish(spark, sf01, out=out_dir)
    assert lists.filter((F.size("tracks") == 0) | (F.size("tracks") > 10)).count() == 0
    prefs = snap.read_latest(spark, out_dir, "prefs")
    prior = read_table(spark, sf01, "prior_prefs")
    trained = lists.select("user_id")
    kept = prior.join(trained, "user_id", "left_anti")
    assert prefs.count() == kept.count() + lists.count()
    recs = snap.read_latest(spark, out_dir, "current_rec")
    heads = lists.select("user_id", F.element_at("tracks", 1).alias("head")).join(recs, "user_id")
    assert heads.filter(F.col("head") != F.col("recommendation")).count() == 0
    assert snap.read_latest(spark, out_dir, "ranking").count() == read_table(spark, sf01, "track_catalog").count()


def test_training_without_feedback_uses_starter_ratings(spark, sf01, out_dir):
    from cadenza.plans import publishing
    from cadenza.sources.tables import read_table

    lists = publishing.bootstrap_then_train(spark, sf01, out=out_dir)
    assert lists.count() > 0
    assert lists.join(read_table(spark, sf01, "listeners"), "user_id", "left_anti").isEmpty()
    tracks = lists.select(F.explode("tracks").alias("id"))
    assert tracks.join(read_table(spark, sf01, "track_catalog"), "id", "left_anti").isEmpty()


def test_reports_are_written(spark, sf01, out_dir):
    from cadenza.plans import serving_jobs
    from cadenza.sources import snapshots as snap
    from cadenza.sources.tables import read_table

    kept = feedback.load_ratings(spark, sf01, out=out_dir).count()
    left_out = snap.read_latest(spark, out_dir, "left_out").first()[0]
    assert kept + left_out == read_table(spark, sf01, "user_ratings").count()
    answers = serving_jobs.serve_recommendations(spark, sf01, out=out_dir)
    counters = snap.read_latest(spark, out_dir, "counters").first()
    assert counters["cache_hits"] == answers.filter("cache_hit").count()
    assert counters["cache_hits"] + counters["cache_misses"] == answers.count()


def test_retrain_then_replay_laws(spark, sf01, out_dir):
    from cadenza.plans import common, publishing
    from cadenza.sources import snapshots as snap

    answers = publishing.retrain_then_replay(spark, sf01, out=out_dir)
    prefs = snap.read_latest(spark, out_dir, "prefs")
    seq = prefs.agg(F.max("seq")).first()[0]
    trained = prefs.filter(F.col("seq") == seq).select("user_id", F.element_at("tracks", 1).alias("head"))
    mine = answers.join(trained, "user_id")
    assert mine.count() > 0
    assert mine.filter(~F.col("cache_hit")).count() == 0
    first_listen = common.accepted(spark, sf01).groupBy("user_id").agg(F.min("seq").alias("first_seq"))
    early = mine.join(first_listen, "user_id", "left").filter(F.col("first_seq").isNull() | (F.col("seq") < F.col("first_seq")))
    assert early.filter(F.col("recommendation") != F.col("head")).count() == 0
    listened = answers.join(first_listen, "user_id").filter(F.col("seq") > F.col("first_seq"))
    assert listened.filter(~F.col("cache_hit")).count() == 0


def test_unrelated_tracks_come_in_id_order(spark):
    # Two groups that rate apart from each other, each fewer tracks than a list holds.
    rows = [(f"U{u}", f"T{t:02}", 5.0) for u in range(40) for t in range(14) if (u < 20) == (t < 7)]
    settings = mdl.ModelSettings(train_weight=1.0)
    prepared = mdl.prepare(spark.createDataFrame(rows, "user_id string, track_id string, rating float"), settings)
    model = mdl.fit(prepared, settings)
    f = {(r["kind"], r["id"]): np.array(r["features"], np.float32) for r in mdl.factors(model, prepared).collect()}
    top = {}
    for r in mdl.top_k(model, prepared, 10).collect():
        top.setdefault(r["user_id"], set()).add(r["track_id"])
    for user, tracks in top.items():
        scores = {i: float(f["user", user] @ v) for (kind, i), v in f.items() if kind == "track"}
        zero = sorted(t for t, s in scores.items() if s == 0)
        assert len(tracks) == 10
        assert sorted(tracks & set(zero)) == zero[: len(tracks & set(zero))]


def test_lists_trained_on_listens_stay_within_their_group(spark, sf01, tmp_path, out_dir):
    import shutil

    from cadenza.plans import publishing
    from cadenza.sources import snapshots as snap
    from cadenza.sources.tables import read_table

    # Listens made up for this test: two groups of 20 users, each with 15 tracks of its own.
    heard = [(f"G{u}", f"T{t:02}") for u in range(40) for t in range(30) if (u < 20) == (t < 15)]
    bodies = [(i, f'{{"user_id":"{u}","track_id":"{t}"}}') for i, (u, t) in enumerate(heard)]
    log = spark.createDataFrame([*bodies, bodies[0]], "seq long, body string").withColumn("ts", F.timestamp_seconds(F.lit(0)))
    log.write.parquet(f"{tmp_path}/listen_log.parquet")
    for name in ("prior_prefs", "prior_recs"):
        shutil.copy(f"{sf01}/{name}.parquet", tmp_path)
    lists = {r.user_id: r.tracks for r in publishing.retrain_from_listens(spark, str(tmp_path), out_dir).collect()}
    assert len(lists) == 40
    for user, tracks in lists.items():
        assert len(set(tracks)) == len(tracks) == 10
        assert all((int(user[1:]) < 20) == (int(t[1:]) < 15) for t in tracks)
    for name in ("prior_prefs", "prior_recs"):
        published = snap.read_latest(spark, out_dir, "prefs" if name == "prior_prefs" else "current_rec")
        assert published.count() == read_table(spark, sf01, name).count() + 40


def test_ranking_quality_counts_hits(spark):
    pairs = lambda *rows: spark.createDataFrame(rows, "user_id string, track_id string")
    lists = pairs(("U1", "A"), ("U1", "B"), ("U2", "C"), ("U3", "A"))
    held_out = pairs(("U1", "A"), ("U1", "A"), ("U1", "X"), ("U2", "P"), ("U4", "P"))
    popular = spark.createDataFrame([("P",), ("P",), ("Q",)], "track_id string")
    found = {r.source: tuple(r)[1:] for r in mdl.ranking_quality(lists, held_out, popular).collect()}
    assert found == {"model": (2, 3, 1, 1 / 3), "popular": (2, 3, 1, 1 / 3)}
    none = {r.source: tuple(r)[1:] for r in mdl.ranking_quality(lists, held_out.limit(0), popular).collect()}
    assert none == {"model": (0, 0, 0, None), "popular": (0, 0, 0, None)}


def test_recommendation_quality_of_planted_groups(spark):
    settings = mdl.ModelSettings()
    prepared = mdl.prepare(_planted(spark), settings)
    lists = mdl.top_k(mdl.fit(prepared, settings), prepared, 10)
    popular = spark.createDataFrame([(f"X{i}",) for i in range(10)], "track_id string")
    found = {r.source: r for r in mdl.ranking_quality(lists, prepared.test, popular).collect()}
    assert found["popular"].hits == 0 < found["model"].hits <= found["model"].targets == found["popular"].targets


def test_held_out_ratings_take_no_joins(spark):
    rows = [(f"U{i % 7}", f"T{i % 11}", float(i % 5)) for i in range(60)] + [(None, "T1", 1.0), ("U1", None, 2.0)]
    prepared = mdl.prepare(spark.createDataFrame(rows, "user_id string, track_id string, rating float"))
    columns = ["user_id", "track_id", "rating"]
    assert sorted(prepared.held_out.select(columns).collect()) == sorted(prepared.test.select(columns).collect()) != []
    assert "Join" not in prepared.held_out._jdf.queryExecution().optimizedPlan().toString()
