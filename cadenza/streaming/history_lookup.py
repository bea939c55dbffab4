"""Answering history requests while listens and requests still arrive, in whatever order.

A request's history is final once every listen with a smaller seq is there.  So
arriving events wait in two tables, and answers are given in steps: each step
covers the seqs between the last one and a new bound below which nothing is
missing.  What earlier steps left of each user is their newest listens at the
last bound, so a step only reads events between the two bounds, however long
the streams have been running.

A step writes parts with its own number and ends by publishing its bound.  If
it is interrupted, the next run writes the same parts again; so every request
is answered once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadenza.operators import history as hist
from cadenza.operators import serving
from cadenza.plans.common import run_folder
from cadenza.plans.serving_jobs import HISTORY_LOOKUP_SQL
from cadenza.sources import snapshots as snap
from cadenza.sources.listen_table import LISTEN_SCHEMA, QUARANTINE_SCHEMA, KeyedEventTable
from cadenza.sources.tables import read_table, table_path
from cadenza.sources.upsert_log import UpsertLog
from cadenza.streaming.jobs import REQUEST_SCHEMA, batch_writer, ingest_both, listens_and_requests
from cadenza.streaming.sources import run_to_end

STREAM_HISTORY_LOOKUP_SQL = HISTORY_LOOKUP_SQL

PROGRESS_SCHEMA = "step INT, until BIGINT"


class HistoryLookup:
    """The tables below ``out`` that waiting events, histories and answers are kept in."""

    def __init__(self, spark: SparkSession, stored: DataFrame, out: str):
        self.spark, self.stored, self.out = spark, stored.select("user_id", "tracks"), out
        self.listens = KeyedEventTable(spark, f"{out}/listens", LISTEN_SCHEMA)
        self.quarantine = KeyedEventTable(spark, f"{out}/quarantine", QUARANTINE_SCHEMA)
        self.requests = KeyedEventTable(spark, f"{out}/requests", REQUEST_SCHEMA)
        self.histories = UpsertLog(spark, f"{out}/histories", ["user_id"], "user_id STRING, tracks ARRAY<STRING>")
        # Answers never change, so there is nothing to compact.
        self.given = UpsertLog(spark, f"{out}/answers", ["seq"], "seq BIGINT, user_id STRING, history ARRAY<STRING>", compact_every=0)

        self.newest = [self._last(table.read()) for table in (self.listens, self.requests)]

    @staticmethod
    def _last(events: DataFrame) -> int:
        return events.agg(F.max("seq")).first()[0] or 0

    def take_in(self, batch: DataFrame, batch_id: int) -> None:
        """Let the events of a micro-batch of ``listens_and_requests`` wait, each seq once."""
        ingest_both(batch, batch_id, self.listens, self.quarantine, self.requests)
        self.newest = [max(n, self._last(batch.where(F.col("kind") == kind))) for n, kind in zip(self.newest, ("listen", "request"))]

    def answer(self, until: int | None = None) -> None:
        """Answer all waiting requests up to the seq ``until``; without it all there are, for when both logs have ended."""
        progress = snap.read_latest(self.spark, self.out, "progress", PROGRESS_SCHEMA).first()
        step, since = (progress["step"] + 1, progress["until"]) if progress else (0, None)
        if until is None:
            until = max(self.newest)
        if since is not None and until <= since:
            return
        due = (F.col("seq") <= until) & (F.lit(True) if since is None else F.col("seq") > since)
        listens, requests = self.listens.read().filter(due), self.requests.read().filter(due)
        seen = listens.select("user_id").unionByName(requests.select("user_id")).distinct()
        stored = serving.upsert_by_user(self.stored, self.histories.read(below=step)).join(seen, "user_id", "left_semi")
        self.given.write(hist.history_at_requests(requests, listens, stored), step)
        heard = stored.join(listens.select("user_id").distinct(), "user_id", "left_semi")
        self.histories.write(hist.merge_history(listens, heard).withColumnRenamed("history", "tracks"), step)
        snap.publish(self.spark.createDataFrame([(step, until)], PROGRESS_SCHEMA), self.out, "progress")

    def answers(self) -> DataFrame:
        """Every answer given so far, by steps that have ended."""
        progress = snap.read_latest(self.spark, self.out, "progress", PROGRESS_SCHEMA).first()
        return self.given.read(below=progress["step"] + 1 if progress else 0)


def start_history_lookup(
    lookup: HistoryLookup, listen_source: str, request_source: str, disorder: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Take in both logs and answer requests once no earlier listen can be missing.

    ``disorder`` says how far behind the newest seq of its log an event may
    arrive.  Without it events may come in any order, and answers wait for a
    call of ``lookup.answer``.  An event that is later than ``disorder`` allows
    doesn't change answers any more, and a request that late stays unanswered.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        lookup.take_in(batch, batch_id)
        batch.unpersist()
        if disorder is not None:
            lookup.answer(min(lookup.newest) - disorder)

    return batch_writer(listens_and_requests(lookup.spark, listen_source, request_source), lookup.out, handle, available_now).start()


def stream_history_lookup(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The history every lookup would have seen, from listens and lookups read as streams."""
    lookup = HistoryLookup(spark, read_table(spark, root, "history_snapshot"), run_folder(spark, "stream_history_lookup", out))
    run_to_end(start_history_lookup(lookup, table_path(root, "listen_log"), table_path(root, "rec_requests")))
    lookup.answer()
    return lookup.answers()
