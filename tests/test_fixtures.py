"""Hand-derived cases: catalog parsing, indexing, payloads, serving sequence, history cap, fallbacks, republish."""

import datetime as dt

import pytest

from cadenza.operators import catalog as cat
from cadenza.operators import history as hist
from cadenza.operators import listens as lz
from cadenza.operators import ratings as rt
from cadenza.operators import plays, serving
from cadenza.sources.catalog_csv import read_catalog_csv

CATALOG_CSV = '''id,name,artists,popularity,genre
T1,"Say ""Hi"", Now","['A', 'B']",80,pop
T2,"two
lines",C,60,
T3,NA,D,60,rock
T4,Città,E,10,folk
T5,Unrated,F,,jazz
T1,Reissue,A,20,pop
'''

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@pytest.fixture()
def raw_catalog(spark, tmp_path):
    path = tmp_path / "catalog.csv"
    path.write_text(CATALOG_CSV, encoding="utf-8")
    return read_catalog_csv(spark, str(path))


def test_catalog_csv_keeps_quotes_newlines_and_na(raw_catalog):
    rows = cat.normalize_catalog(raw_catalog).orderBy("src_pos").collect()
    assert [r["id"] for r in rows] == ["T1", "T2", "T3", "T4", "T5", "T1"]
    assert rows[0]["name"] == 'Say "Hi", Now'
    assert rows[1]["name"] == "two\nlines"
    assert rows[1]["genre"] is None
    assert rows[2]["name"] == "NA"
    assert rows[3]["name"] == "Città"
    assert rows[0]["artist"] == "['A', 'B']"
    assert all(r["album"] == "" for r in rows)


def test_ranking_first_row_lookup_and_bias(raw_catalog):
    ranking = cat.popularity_ranking(raw_catalog).orderBy("rank").collect()
    assert [r["track_id"] for r in ranking] == ["T1", "T2", "T3", "T1", "T4", "T5"]
    assert [r["rank"] for r in ranking] == [1, 2, 3, 4, 5, 6]
    pop = {r["track_id"]: r["popularity"] for r in cat.first_row_popularity(raw_catalog).collect()}
    assert pop["T1"] == 80
    bias = {r["track_id"]: r["bias"] for r in cat.rating_prior(raw_catalog).collect()}
    assert bias == {"T1": 3.0, "T2": 3.0, "T3": 3.0, "T4": 0.5, "T5": None}


def test_catalog_without_name_fails(raw_catalog):
    with pytest.raises(cat.CatalogSchemaError):
        cat.normalize_catalog(raw_catalog.drop("name"))


def test_index_order_most_frequent_then_string_order(spark):
    df = spark.createDataFrame([(u, "T1", 1.0) for u in ["U2", "U10", "U3", "U3", "U1"]], "user_id string, track_id string, rating float")
    got = {r["user_id"]: r["user_index"] for r in rt.index_map(df, "user_id", "user_index").collect()}
    assert got == {"U3": 0, "U1": 1, "U10": 2, "U2": 3}


def test_listen_payloads(spark):
    # Made-up request bodies covering each validation outcome.
    bodies = [
        ('{"user_id":"U1","track_id":"T1"}', None, "U1", "T1"),
        ('{"user_id":7,"track_id":9}', None, "7", "9"),
        ('{"track_id":"T1"}', "missing_field", None, "T1"),
        ("{}", "missing_field", None, None),
        ('{"user_id":1e39,"track_id":-2.5e300}', None, "1" + "0" * 39, "-25" + "0" * 299),
        ('{"user_id":1e999,"track_id":"T1"}', None, "Infinity", "T1"),
        ("[1]", "malformed", None, None),
        ("{bad", "malformed", None, None),
        ('{"user_id":null,"track_id":"T1"}', "bad_value", None, "T1"),
        ('{"user_id":"U1","track_id":[1]}', "bad_value", "U1", None),
        ('{"user_id":true,"track_id":"T1"}', "bad_value", None, "T1"),
        ("", "malformed", None, None),
        (None, "malformed", None, None),
        ('{"user_id":"U1","track_id":7.5,"client":{"x":1}}', None, "U1", "7.5"),
    ]
    raw = spark.createDataFrame(
        [(i, T0, b) for i, (b, *_rest) in enumerate(bodies)], "seq bigint, ts timestamp, body string"
    )
    got = {r["seq"]: r for r in lz.classify_listens(raw).collect()}
    for i, (_, reason, user, track) in enumerate(bodies):
        assert got[i]["reason"] == reason, bodies[i]
        assert got[i]["user_id"] == user, bodies[i]
        assert got[i]["track_id"] == track, bodies[i]
    accepted = {r["seq"] for r in lz.accepted_listens(raw).collect()}
    rejected = {r["seq"] for r in lz.quarantined_listens(raw).collect()}
    assert accepted == {i for i, (_, reason, *_ids) in enumerate(bodies) if reason is None}
    assert accepted | rejected == set(range(len(bodies))) and not accepted & rejected


def _serving_state(spark):
    prefs = spark.createDataFrame([("U1", ["T3", "T1"], 0), ("U2", [], 0)], "user_id string, tracks array<string>, seq bigint")
    recs = spark.createDataFrame([("U1", "T3", 0)], "user_id string, recommendation string, seq bigint")
    pool = spark.createDataFrame([(1, "T9")], "rank bigint, track_id string")
    return prefs, recs, pool


def test_serving_sequence(spark):
    prefs, recs, pool = _serving_state(spark)
    events = [
        (1, "request", "U1", None), (2, "request", "U3", None), (3, "request", "U3", None),
        (4, "listen", "U3", "T1"), (5, "request", "U3", None), (6, "listen", "U1", "T3"),
        (7, "listen", "U1", "T3"), (8, "listen", "U1", "ZZ"), (9, "request", "U2", None),
        (10, "listen", "U2", "T1"), (11, "request", "U2", None),
    ]
    listens = spark.createDataFrame(
        [(s, T0 + dt.timedelta(seconds=s), u, t) for s, k, u, t in events if k == "listen"],
        "seq bigint, ts timestamp, user_id string, track_id string",
    )
    requests = spark.createDataFrame(
        [(s, T0 + dt.timedelta(seconds=s), u) for s, k, u, t in events if k == "request"],
        "seq bigint, ts timestamp, user_id string",
    )
    preds = serving.predict_next(listens, prefs, pool, "X1")
    got_preds = {r["seq"]: r["predicted_next"] for r in preds.collect()}
    assert got_preds == {4: "T9", 6: "T3", 7: "T3", 8: "T3", 10: "X1"}
    answers = serving.serve_requests(requests, serving.recommendation_writes(recs, preds), pool)
    got = {r["seq"]: (r["recommendation"], r["cache_hit"], r["fallback_used"]) for r in answers.collect()}
    assert got == {
        1: ("T3", True, False), 2: ("T9", False, True), 3: ("T9", False, True),
        5: ("T9", True, False), 9: ("T9", False, True), 11: ("X1", True, False),
    }
    counters = serving.serving_counters(answers).first()
    assert (counters["cache_hits"], counters["cache_misses"], counters["fallbacks_used"]) == (3, 3, 3)
    histories = {r["user_id"]: r["history"] for r in hist.recent_history(listens).collect()}
    assert histories["U1"] == ["ZZ", "T3", "T3"]
    lookups = spark.createDataFrame([(20, T0, "U1"), (21, T0, "U4")], "seq bigint, ts timestamp, user_id string")
    empty = spark.createDataFrame([], "user_id string, tracks array<string>")
    at = {r["user_id"]: r["history"] for r in hist.history_at_requests(lookups, listens, empty).collect()}
    assert at == {"U1": ["ZZ", "T3", "T3"], "U4": []}


def test_history_cap(spark):
    listens = spark.createDataFrame(
        [(i, T0, "U1", f"T{i}") for i in range(1, 106)], "seq bigint, ts timestamp, user_id string, track_id string"
    )
    h = hist.recent_history(listens).first()["history"]
    assert len(h) == 100 and h[0] == "T105" and h[-1] == "T6"
    lookups = spark.createDataFrame([(106, T0, "U1"), (50, T0, "U1")], "seq bigint, ts timestamp, user_id string")
    stored = spark.createDataFrame([("U1", ["OLD"])], "user_id string, tracks array<string>")
    at = {r["seq"]: r["history"] for r in hist.history_at_requests(lookups, listens, stored).collect()}
    assert at[106] == h
    assert at[50] == [f"T{i}" for i in range(49, 0, -1)] + ["OLD"]


def test_fallback_tiers(spark):
    defaults = spark.createDataFrame([(i, f"X{i}") for i in range(1, 6)], "pos int, title string")
    ranking = spark.createDataFrame([(i, f"R{i}") for i in range(1, 13)], "rank bigint, track_id string")
    assert [r["track_id"] for r in cat.popular_tracks(cat.fallback_pool(ranking, defaults)).orderBy("rank").collect()] == [
        f"R{i}" for i in range(1, 11)
    ]
    unpublished = cat.fallback_pool(None, defaults, published=False)
    assert [r["track_id"] for r in cat.popular_tracks(unpublished).orderBy("rank").collect()] == [f"X{i}" for i in range(1, 6)]
    empty = spark.createDataFrame([], "rank bigint, track_id string")
    assert cat.popular_tracks(cat.fallback_pool(empty, defaults)).count() == 0
    reqs = spark.createDataFrame([(1, "U1"), (2, "U2")], "seq bigint, user_id string")
    assert all(r["pick"] is None for r in serving.fallback_picks(reqs, empty).collect())
    picks = serving.fallback_picks(reqs, ranking).collect()
    assert all(r["pick"].startswith("R") for r in picks)


def test_republish_keeps_untouched_users(spark):
    old = spark.createDataFrame([("U1", "T1", 1), ("U2", "T2", 1)], "user_id string, recommendation string, seq bigint")
    new = spark.createDataFrame([("U1", "T5", 2), ("U3", "T6", 2)], "user_id string, recommendation string, seq bigint")
    got = {r["user_id"]: r["recommendation"] for r in serving.upsert_by_user(old, new).collect()}
    assert got == {"U1": "T5", "U2": "T2", "U3": "T6"}


def test_successors_count_plays_in_order_of_seq(spark):
    heard = [(1, "U1", "A"), (2, "U1", "B"), (4, "U2", "C"), (5, "U1", "A"), (6, "U1", "B"), (9, "U1", "C")]
    listens = spark.createDataFrame(heard, "seq bigint, user_id string, track_id string")
    found = {tuple(r) for r in plays.track_successors(listens).collect()}
    assert found == {("A", 1, "B", 2), ("B", 1, "A", 1), ("B", 2, "C", 1)}
    assert {tuple(r) for r in plays.track_successors(listens, k=1, n_buckets=2).collect()} == {("A", 1, "B", 2), ("B", 1, "A", 1)}
