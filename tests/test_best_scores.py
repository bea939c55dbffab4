"""Best tracks per user without comparing all pairs: the same as from all pairs, and ties in ID order."""

from types import SimpleNamespace

import numpy as np
from pyspark.sql import functions as F

from cadenza.operators import best_scores as bs
from cadenza.operators import model as mdl

FACTORS = "id int, features array<float>"


def _model(spark, users, tracks):
    named = lambda side, name: spark.createDataFrame([(f"{name[0].upper()}{i:04}", i) for i in range(len(side))], f"{name}_id string, {name}_index int")
    table = lambda side: spark.createDataFrame([(i, [float(x) for x in row]) for i, row in enumerate(side)], FACTORS)
    model = SimpleNamespace(userFactors=table(users), itemFactors=table(tracks))
    return model, SimpleNamespace(user_map=named(users, "user"), track_map=named(tracks, "track"))


def test_equal_scores_of_different_tracks_come_in_id_order(spark):
    tracks = [(1 + i / 32, 3 - i / 32) for i in range(64)]
    found = mdl.top_k(*_model(spark, [(1, 1)], tracks[::-1]), k=10).collect()
    assert sorted((r.track_id, r.predicted_rating) for r in found) == [(f"T{i:04}", 4.0) for i in range(10)]


def test_only_blocks_that_can_matter_are_compared(spark, monkeypatch):
    monkeypatch.setattr(bs, "BLOCK_TRACKS", 16)
    monkeypatch.setattr(bs, "LEADERS", 16)
    monkeypatch.setattr(bs, "LEADERS_PER_FACTOR", 2)
    rng = np.random.default_rng(1)
    users = rng.random((50, 4)).astype(np.float32) * (rng.random((50, 4)) < 0.6)
    tracks = (rng.random((800, 4)) * rng.random((800, 1)) ** 3).astype(np.float32) * (rng.random((800, 4)) < 0.6)
    tracks = np.unique(tracks, axis=0)
    model, _ = _model(spark, users, tracks)
    found = {}
    rows = bs.best_scores(model.userFactors, model.itemFactors, 10).collect()
    for r in rows:
        found.setdefault(r.user_index, []).append(r.rating)
    for user, factors in enumerate(users):
        scores = np.sort((tracks @ factors)[tracks @ factors > 0])[::-1][:10]
        assert np.allclose(sorted(found.get(user, []), reverse=True)[: len(scores)], scores, atol=1e-5)
    assert len(rows) < 50 * 40


def test_users_of_one_block_are_dealt_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(bs, "USERS_PER_SHARE", 50, raising=False)
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "50")
    try:
        model, _ = _model(spark, [(1 + i, 1) for i in range(600)], [(1, 2), (3, 1), (2, 2)])
        found = bs.best_scores(model.userFactors.coalesce(1), model.itemFactors, 2).select("user_index", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set(batch, before)
    assert len(found) == 1200 and {r.user_index for r in found} == set(range(600))
    assert len({r.task for r in found}) > 2
