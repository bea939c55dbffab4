"""Streaming jobs equal their batch twins with out-of-order files, cross-file redeliveries and a restart."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cadenza.operators import http_metrics as hm
from cadenza.plans import listening, serving_jobs
from cadenza.sources.tables import read_table
from cadenza.streaming import jobs as sj
from cadenza.streaming.history_lookup import HistoryLookup, start_history_lookup
from cadenza.streaming.sources import run_to_end
from tests.conftest import spark_rows

ORDER = [2, 0, 3, 1]


def _chunks(table: pa.Table, n: int = 4):
    seqs = table.column("seq").to_numpy()
    order = seqs.argsort()
    size = len(order) // n + 1
    parts = [table.take(order[i * size:(i + 1) * size]) for i in range(n)]
    # Redeliver a slice of the first chunk inside the last one.
    parts[-1] = pa.concat_tables([parts[-1], parts[0].slice(0, 50)])
    return parts


def _feed(folder, parts, which):
    folder.mkdir(parents=True, exist_ok=True)
    for i in which:
        pq.write_table(parts[i], str(folder / f"chunk-{i}.parquet"))


def _run_twice(tmp_path, source_name, table_path, start):
    """Deliver the chunks in two runs of the same query (a stop and a restart in between)."""
    parts = _chunks(pq.read_table(table_path))
    src = tmp_path / source_name
    _feed(src, parts, ORDER[:2])
    run_to_end(start(str(src)))
    _feed(src, parts, ORDER[2:])
    run_to_end(start(str(src)))


@pytest.fixture()
def listen_source(sf01):
    return f"{sf01}/listen_log.parquet"


def test_ingest_equals_batch(spark, sf01, tmp_path, listen_source):
    out = str(tmp_path / "out")
    _run_twice(tmp_path, "listens", listen_source, lambda s: sj.start_ingest_listens(spark, s, out))
    expected = listening.validate_listens(spark, sf01).withColumn("day", F.to_date("ts"))
    assert spark_rows(sj.ingested_listens(spark, out)) == spark_rows(expected)
    q = sj.ingested_quarantine(spark, out).drop("day")
    assert spark_rows(q) == spark_rows(listening.quarantine_listens(spark, sf01))


def test_record_listens_equals_batch(spark, sf01, tmp_path, listen_source):
    out = str(tmp_path / "out")
    _run_twice(tmp_path, "listens", listen_source, lambda s: sj.start_record_listens(spark, sf01, s, out))
    from cadenza.sources.listen_table import PREDICTION_SCHEMA, KeyedEventTable

    preds = KeyedEventTable(spark, f"{out}/predictions", PREDICTION_SCHEMA).read().select(
        "seq", "ts", "user_id", "track_id", "predicted_next"
    )
    assert spark_rows(preds) == spark_rows(serving_jobs.predict_next(spark, sf01).drop("basis"))
    assert spark_rows(sj.recorded_history(spark, sf01, out)) == spark_rows(serving_jobs.merge_history_snapshot(spark, sf01))
    assert spark_rows(sj.recorded_current(spark, sf01, out)) == spark_rows(serving_jobs.latest_recommendation(spark, sf01))


def test_stream_history_equals_batch(spark, sf01, tmp_path, listen_source):
    out = str(tmp_path / "out")
    _run_twice(tmp_path, "listens", listen_source, lambda s: sj.start_stream_history(spark, s, out))
    assert spark_rows(sj.recorded_history(spark, sf01, out)) == spark_rows(serving_jobs.merge_history_snapshot(spark, sf01))


def test_stream_current_recs_equals_batch(spark, sf01, tmp_path, listen_source):
    out = str(tmp_path / "out")
    _run_twice(tmp_path, "listens", listen_source, lambda s: sj.start_stream_current_recs(spark, sf01, s, out))
    assert spark_rows(sj.recorded_current(spark, sf01, out)) == spark_rows(serving_jobs.latest_recommendation(spark, sf01))


def test_stream_serving_equals_batch(spark, sf01, tmp_path, listen_source):
    out = str(tmp_path / "out")
    listen_parts = _chunks(pq.read_table(listen_source))
    request_parts = _chunks(pq.read_table(f"{sf01}/rec_requests.parquet"))
    ls, rs = tmp_path / "l", tmp_path / "r"
    # Requests arrive ahead of the listens that precede them.
    _feed(rs, request_parts, [0, 1, 2, 3])
    _feed(ls, listen_parts, [1])
    run_to_end(sj.start_stream_serving(spark, sf01, str(ls), str(rs), out))
    _feed(ls, listen_parts, [3, 0, 2])
    run_to_end(sj.start_stream_serving(spark, sf01, str(ls), str(rs), out))
    answers = sj.served_answers(spark, out)
    expected = serving_jobs.serve_recommendations(spark, sf01)
    assert spark_rows(answers) == spark_rows(expected)
    windows = sj.window_counters(spark, out)
    assert spark_rows(windows) == spark_rows(sj.counters_by_window(expected))
    sums = windows.agg(F.sum("cache_hits"), F.sum("cache_misses"), F.sum("fallbacks_used")).first()
    counters = serving_jobs.serving_counters(spark, sf01).first()
    assert tuple(sums) == (counters["cache_hits"], counters["cache_misses"], counters["fallbacks_used"])


def test_stream_request_stats_equals_batch(spark, sf01, tmp_path):
    out = str(tmp_path / "out")
    table = pq.read_table(f"{sf01}/http_requests.parquet")
    n = table.num_rows
    parts = [table.slice(i * (n // 3 + 1), n // 3 + 1) for i in range(3)]
    src = tmp_path / "http"
    _feed(src, parts, [2, 0])
    run_to_end(sj.start_stream_request_stats(spark, str(src), out))
    _feed(src, parts, [1])
    run_to_end(sj.start_stream_request_stats(spark, str(src), out))
    from cadenza.sources.upsert_log import UpsertLog

    got = UpsertLog(spark, f"{out}/request_stats", ["method", "path", "status"], sj.STATS_SCHEMA).read()
    assert spark_rows(got) == spark_rows(hm.request_stats(read_table(spark, sf01, "http_requests")))


def test_stream_hourly_plays_equals_batch(spark, sf01, tmp_path, listen_source):
    out = str(tmp_path / "out")
    _run_twice(tmp_path, "listens", listen_source, lambda s: sj.start_stream_hourly_track_plays(spark, s, out))
    from cadenza.sources.upsert_log import UpsertLog

    got = UpsertLog(spark, f"{out}/hourly", ["hour", "track_id"], sj.HOURLY_SCHEMA).read()
    expected = (
        listening.validate_listens(spark, sf01)
        .groupBy(F.date_trunc("hour", "ts").alias("hour"), "track_id")
        .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners"))
    )
    assert spark_rows(got) == spark_rows(expected)


def _lookup(spark, root, out):
    return HistoryLookup(spark, read_table(spark, root, "history_snapshot"), out)


def test_history_lookup_in_any_order_equals_batch(spark, sf01, tmp_path, listen_source):
    out, ls, rs = str(tmp_path / "out"), tmp_path / "l", tmp_path / "r"
    listen_parts, request_parts = _chunks(pq.read_table(listen_source)), _chunks(pq.read_table(f"{sf01}/rec_requests.parquet"))
    _feed(rs, request_parts, [3, 1])
    _feed(ls, listen_parts, [2])
    run_to_end(start_history_lookup(_lookup(spark, sf01, out), str(ls), str(rs)))
    assert _lookup(spark, sf01, out).answers().isEmpty()
    _feed(rs, request_parts, [0, 2])
    _feed(ls, listen_parts, [3, 0, 1])
    lookup = _lookup(spark, sf01, out)
    run_to_end(start_history_lookup(lookup, str(ls), str(rs)))
    lookup.answer()
    assert spark_rows(lookup.answers()) == spark_rows(serving_jobs.history_lookup(spark, sf01))


def test_history_lookup_answers_as_events_come_in(spark, sf01, tmp_path, listen_source, monkeypatch):
    out, ls, rs = str(tmp_path / "out"), tmp_path / "l", tmp_path / "r"
    listen_parts, request_parts = _chunks(pq.read_table(listen_source)), _chunks(pq.read_table(f"{sf01}/rec_requests.parquet"))
    expected = {r.seq: tuple(r) for r in serving_jobs.history_lookup(spark, sf01).collect()}
    given = {}
    for i in range(4):
        _feed(rs, request_parts, [i])
        _feed(ls, listen_parts, [i])
        lookup = _lookup(spark, sf01, out)
        if i == 2:  # a step that stops before its end is done again
            with monkeypatch.context() as m, pytest.raises(Exception, match="stopped"):
                m.setattr("cadenza.sources.snapshots.publish", lambda *_: (_ for _ in ()).throw(InterruptedError("stopped")))
                run_to_end(start_history_lookup(lookup, str(ls), str(rs), disorder=1000))
            lookup = _lookup(spark, sf01, out)
        run_to_end(start_history_lookup(lookup, str(ls), str(rs), disorder=1000))
        rows = lookup.answers().collect()
        answers = {r.seq: tuple(r) for r in rows}
        assert len(rows) == len(answers) > len(given)
        assert given.items() <= answers.items() <= expected.items()
        given = answers
    lookup.answer()
    assert {r.seq: tuple(r) for r in lookup.answers().collect()} == expected
