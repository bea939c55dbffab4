"""Table loading and publishing shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cadenza.operators import catalog as cat
from cadenza.operators.listens import accepted_listens
from cadenza.session import shared_dir
from cadenza.sources import snapshots as snap
from cadenza.sources.catalog_csv import parse_catalog_files
from cadenza.sources.tables import read_table


def accepted(spark: SparkSession, root: str) -> DataFrame:
    """Accepted listens of ``listen_log`` (one row per seq)."""
    return accepted_listens(read_table(spark, root, "listen_log"))


def requests(spark: SparkSession, root: str) -> DataFrame:
    """Recommendation lookups, one row per seq (redeliveries count once)."""
    return read_table(spark, root, "rec_requests").select("seq", "ts", "user_id").dropDuplicates(["seq"])


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "track_catalog")


def delivered_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The records of the newest catalog delivery, parsed from its CSV files."""
    return parse_catalog_files(read_table(spark, root, "track_catalog_csv"))


def ranking(spark: SparkSession, root: str) -> DataFrame:
    return cat.popularity_ranking(catalog(spark, root))


def defaults(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "default_titles")


def first_default(spark: SparkSession, root: str) -> str | None:
    """The first default title (pos 1); a five-row table, read once."""
    row = defaults(spark, root).orderBy("pos").select("title").first()
    return row["title"] if row else None


def pool(spark: SparkSession, root: str, published: bool = True) -> DataFrame:
    return cat.fallback_pool(ranking(spark, root) if published else None, defaults(spark, root), published)


def prefs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "prior_prefs")


def prior_recs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "prior_recs")


def event_seq_range(spark: SparkSession, root: str) -> tuple[int, int]:
    """Range of seq over the raw event logs: a scan of one column, no body parsing."""
    from cadenza.operators.ordered import seq_range

    seqs = read_table(spark, root, "listen_log").select("seq").unionByName(
        read_table(spark, root, "rec_requests").select("seq")
    )
    return seq_range(seqs)


def run_folder(spark: SparkSession, job: str, out: str | None = None) -> str:
    """A fresh folder for one run of a job."""
    if out:
        return out.rstrip("/")
    return f"{shared_dir(spark)}/cadenza/{job}/{uuid.uuid4().hex}"


def published(spark: SparkSession, df: DataFrame, job: str, name: str, out: str | None = None) -> DataFrame:
    """``df`` written as a new snapshot of table ``name`` and read back from there."""
    folder = run_folder(spark, job, out)
    snap.publish(df, folder, name)
    return snap.read_latest(spark, folder, name)
