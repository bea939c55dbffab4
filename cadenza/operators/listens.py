"""Listen events: parsing, validation, quarantine and the accepted-listen table.

``seq`` names an event: rows with equal seq are redeliveries of one event and
count once.  Deduplication is a shuffle on seq, which is uniformly spread
(seq is unique per event), done after parsing and projection so that only the
narrow typed columns cross the network, never the raw bodies of accepted rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.listen_body import keep_rejected_body, with_listen_fields
from cadenza.functions.times import utc_day


def parse_listens(raw: DataFrame) -> DataFrame:
    """One row per distinct seq: seq, ts, is_object, user_id, track_id."""
    return (
        with_listen_fields(raw.select("seq", "ts", "body"))
        .select("seq", "ts", "is_object", "user_id", "track_id")
        .dropDuplicates(["seq"])
    )


def classify_listens(raw: DataFrame) -> DataFrame:
    """Every raw row: seq, ts, user_id, track_id, reason (NULL when accepted) and, for rejected rows, the body."""
    fields = with_listen_fields(raw.select("seq", "ts", "body"))
    return keep_rejected_body(fields).select("seq", "ts", "body", "user_id", "track_id", "reason")


def listen_events(raw: DataFrame) -> DataFrame:
    """One classified row per distinct seq.

    Deduplicating before splitting accepted from rejected rows keeps the
    split filter above the aggregation, where the optimizer cannot push it
    back into the parse and evaluate the parse once per condition.
    """
    return classify_listens(raw).dropDuplicates(["seq"])


def accepted_listens(raw: DataFrame) -> DataFrame:
    """One row per accepted seq: seq, ts, user_id, track_id (typed, ready for serving)."""
    return accepted_events(listen_events(raw))


def accepted_events(events: DataFrame) -> DataFrame:
    return events.filter(F.col("reason").isNull()).select("seq", "ts", "user_id", "track_id")


def quarantined_listens(raw: DataFrame) -> DataFrame:
    """One row per rejected seq: seq, ts, raw body and the reason it was rejected."""
    return quarantined_events(listen_events(raw))


def quarantined_events(events: DataFrame) -> DataFrame:
    return events.filter(F.col("reason").isNotNull()).select("seq", "ts", "body", "reason")


def reject_reason_summary(raw: DataFrame) -> DataFrame:
    """Rejected events per UTC day and reason, with their share of all events that day."""
    events = listen_events(raw).select("seq", utc_day("ts").alias("day"), "reason")
    per_day = events.groupBy("day").agg(F.count(F.lit(1)).alias("n_events"))
    rejected = (
        events.filter(F.col("reason").isNotNull())
        .groupBy("day", "reason")
        .agg(F.count(F.lit(1)).alias("n_rejected"))
    )
    return rejected.join(per_day, "day").select(
        "day",
        "reason",
        "n_rejected",
        (F.col("n_rejected") / F.col("n_events")).cast("double").alias("share"),
    )


def with_day(listens: DataFrame) -> DataFrame:
    return listens.withColumn("day", utc_day("ts"))


def redeliveries(df: DataFrame, source: str) -> DataFrame:
    """Seqs that occur on two or more rows, with the number of copies."""
    return (
        df.groupBy("seq")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .select(F.lit(source).alias("source"), "seq", "copies")
    )
