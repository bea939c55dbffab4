"""Streamed histories of users with very many listens."""

from types import SimpleNamespace

import pandas as pd

from cadenza.streaming import jobs as sj


def test_new_listens_are_cut_before_they_are_collected(spark):
    stored = spark.createDataFrame([("U1", [3, 2, 1], ["C", "B", "A"])], sj.ENTRIES_SCHEMA)
    new = spark.createDataFrame([("U1", s, f"T{s}") for s in (9, 5, 7, 6)] + [("U2", 4, "X")], "user_id string, seq long, track_id string")
    merged = sj._merge_entries(stored, new.repartition(3), 3)
    assert {r.user_id: (r.seqs, r.tracks) for r in merged.collect()} == {"U1": ([9, 7, 6], ["T9", "T7", "T6"]), "U2": ([4], ["X"])}
    assert "WindowGroupLimit" in merged._jdf.queryExecution().executedPlan().toString()


def test_state_keeps_the_newest_listens_once():
    kept = []
    state = SimpleNamespace(exists=True, get=([5, 2], ["E", "B"]), update=kept.append)
    batch = lambda *rows: pd.DataFrame(rows, columns=["seq", "track_id", "accepted"])
    batches = iter([batch((5, "E", True), (9, "I", False), (7, "G", True)), batch((1, "A", True), (7, "G", True), (6, "F", True))])
    (row,) = next(sj._history_state_fn(3)(("U1",), batches, state)).itertuples(index=False)
    assert row == ("U1", [7, 6, 5], ["G", "F", "E"]) and kept == [([7, 6, 5], ["G", "F", "E"])]
