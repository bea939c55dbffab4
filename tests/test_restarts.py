"""Stops, reruns and session settings must not change results."""

import pytest
from pyspark.sql import functions as F

from cadenza.functions.listen_body import with_listen_fields
from cadenza.operators.catalog import popularity_ranking
from cadenza.plans import catalog_jobs, listening, publishing
from cadenza.sources import snapshots as snap

from conftest import spark_rows


def test_ranks_survive_a_cleared_cache(spark, sf01):
    catalog = spark.read.parquet(f"{sf01}/track_catalog.parquet")
    ranking = popularity_ranking(catalog)
    spark.catalog.clearCache()
    assert sorted(r.rank for r in ranking.collect()) == list(range(1, catalog.count() + 1))


# Bodies made up for this test.
BODIES = {
    '{"user_id":"U1","track_id":"T1"}': ("U1", "T1", None),
    '{"user_id":"U1","track_id":"T1"} junk': (None, None, "malformed"),
    '{"user_id":"U1","track_id":"T1"}]': (None, None, "malformed"),
    '{"user_id":"U1"},{"track_id":"T1"}': (None, None, "malformed"),
    '{"user_id":"U1","track_id":"T1","user_id":"U2"}': ("U2", "T1", None),
    '{"user_id":1e20,"track_id":123456789012345678901234567890123456789012}': ("100000000000000000000", "123456789012345678901234567890123456789012", None),
    '{"user_id":7,"track_id":7.5}': ("7", "7.5", None),
    '{"user_id":null,"track_id":"T"}': (None, "T", "bad_value"),
    "[]": (None, None, "malformed"),
    "": (None, None, "malformed"),
}


def test_listen_bodies(spark):
    rows = with_listen_fields(spark.createDataFrame([(b,) for b in BODIES], "body string")).collect()
    assert {r.body: (r.user_id, r.track_id, r.reason) for r in rows} == BODIES


@pytest.fixture(scope="module")
def growing_root(spark, sf01, tmp_path_factory):
    """A copy of the tables whose listen log first ends in the middle."""
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in ("track_catalog", "default_titles", "prior_prefs", "prior_recs", "history_snapshot"):
        spark.read.parquet(f"{sf01}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    log = spark.read.parquet(f"{sf01}/listen_log.parquet")
    middle = log.approxQuantile("seq", [0.5], 0.01)[0]
    log.filter(F.col("seq") < middle).write.parquet(f"{folder}/listen_log.parquet")
    return folder, log.filter(F.col("seq") >= middle)


def test_incremental_run_stops_and_goes_on(spark, sf01, growing_root, tmp_path, monkeypatch):
    root, later = growing_root
    out, publish, written = str(tmp_path / "state"), snap.publish, []

    def stop_after_first(df, folder, name):
        if written:
            raise InterruptedError
        written.append(publish(df, folder, name))

    monkeypatch.setattr(snap, "publish", stop_after_first)
    with pytest.raises(InterruptedError):
        publishing.incremental_record_listens(spark, root, out=out)
    monkeypatch.setattr(snap, "publish", publish)
    publishing.incremental_record_listens(spark, root, cuts=[], out=out)
    later.write.mode("append").parquet(f"{root}/listen_log.parquet")
    spark.catalog.refreshByPath(f"{root}/listen_log.parquet")
    got = spark_rows(publishing.incremental_record_listens(spark, root, out=out))
    assert got == spark_rows(publishing.incremental_record_listens(spark, sf01, cuts=[]))


def test_published_steps_can_be_read_back(spark, sf01, tmp_path):
    out = str(tmp_path)
    for job, name in ((catalog_jobs.ingest_catalog, "catalog"), (catalog_jobs.publish_popularity_ranking, "ranking"), (listening.validate_listens, "listens")):
        assert spark_rows(job(spark, sf01, out=out)) == spark_rows(snap.read_latest(spark, out, name))
    assert snap.is_published(spark, out, "quarantine")


def test_days_are_utc_in_any_session_zone(spark, sf01):
    jobs = [listening.daily_active_listeners, listening.reject_reason_summary]
    expected = [spark_rows(job(spark, sf01)) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert [spark_rows(job(spark, sf01)) for job in jobs] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
