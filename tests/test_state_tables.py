"""Tables of recorded events and state: what one pass over the log gives, and what reading and merging needn't shuffle."""

from cadenza.operators import serving
from cadenza.plans import publishing
from cadenza.sources.listen_table import KeyedEventTable
from cadenza.sources.upsert_log import UpsertLog
from cadenza.streaming import jobs as streaming


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_recording_goes_through_the_log_once(spark, sf01, out_dir, monkeypatch):
    passes, classify = [], publishing.listen_events
    monkeypatch.setattr(publishing, "listen_events", lambda raw: passes.append(raw) or classify(raw))
    recorded = publishing.record_listens(spark, sf01, out_dir)
    assert len(passes) == 1
    rejected = publishing.snap.read_latest(spark, out_dir, "quarantine")
    seqs = spark.read.parquet(f"{sf01}/listen_log.parquet").select("seq").distinct()
    assert rejected.count() > 0 and recorded.count() + rejected.count() == seqs.count()
    assert recorded.join(rejected, "seq").isEmpty()


def test_only_the_latest_listen_of_a_user_is_predicted_for_current_recommendations(spark, sf01, monkeypatch):
    predicted, predict = [], serving.predict_next

    def counted(listens, *args, **kwargs):
        predicted.append(not listens.isStreaming and listens.count() == listens.select("user_id").distinct().count())
        return predict(listens, *args, **kwargs)

    monkeypatch.setattr(serving, "predict_next", counted)
    assert streaming.stream_current_recs(spark, sf01).count() > 0
    assert predicted and all(predicted)


def test_distinct_rows_are_merged_once(spark, out_dir):
    table = KeyedEventTable(spark, out_dir, "seq BIGINT, user_id STRING, day DATE")
    rows = lambda *seqs: spark.createDataFrame([(s, f"U{s}") for s in seqs], "seq long, user_id string").selectExpr("*", "date'2026-03-02' AS day")
    table.merge(rows(1, 2), part=0, distinct=True)
    table.merge(rows(2, 3), part=1, distinct=True)
    table.merge(rows(2, 3), part=1, distinct=True)
    assert sorted(r.seq for r in table.read().collect()) == [1, 2, 3]


def test_state_of_one_part_is_read_without_a_shuffle(spark, out_dir):
    log = UpsertLog(spark, out_dir, ["user_id"], "user_id STRING, seq BIGINT")
    rows = lambda **seqs: spark.createDataFrame(list(seqs.items()), "user_id string, seq long")
    log.write(rows(U1=1, U2=2), 0)
    assert "Exchange" not in _plan(log.read())
    log.write(rows(U2=5, U3=6), 1)
    assert sorted(map(tuple, log.read().collect())) == [("U1", 1), ("U2", 5), ("U3", 6)]
