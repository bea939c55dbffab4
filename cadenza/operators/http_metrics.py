"""Metrics over the API access log: request counters, latency histograms, error rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.times import utc_hour

# Default latency histogram bounds of the metrics exporter, in seconds; +Inf is implied last.
DEFAULT_BUCKETS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0]


def histogram_columns(buckets: list[float] | None = None):
    bounds = list(buckets or DEFAULT_BUCKETS)
    seconds = F.col("duration_ms") / F.lit(1000.0)
    counts = [F.count_if(seconds <= F.lit(float(b))) for b in bounds]
    counts.append(F.count(F.lit(1)))
    return [
        F.count(F.lit(1)).alias("request_count"),
        F.sum(seconds).cast("double").alias("duration_sum_seconds"),
        F.array(*counts).alias("bucket_counts"),
    ]


def request_stats(log: DataFrame, buckets: list[float] | None = None) -> DataFrame:
    return log.groupBy("method", "path", "status").agg(*histogram_columns(buckets))


def request_totals(log: DataFrame) -> DataFrame:
    return log.groupBy("method", "status").agg(F.count(F.lit(1)).alias("request_count"))


def endpoint_error_rates(log: DataFrame) -> DataFrame:
    return (
        log.withColumn("hour", utc_hour("ts"))
        .groupBy("hour", "endpoint")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("status").between(400, 499)).alias("client_errors"),
            F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
        )
        .withColumn(
            "error_rate",
            ((F.col("client_errors") + F.col("server_errors")) / F.col("requests")).cast("double"),
        )
    )


def endpoint_latency_quantiles(log: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate p50/p95/p99 per route; rank error at most 1/accuracy of the group size."""
    q = F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        log.groupBy("endpoint")
        .agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"))
        .select(
            "endpoint",
            "requests",
            F.col("_q")[0].cast("bigint").alias("p50_ms"),
            F.col("_q")[1].cast("bigint").alias("p95_ms"),
            F.col("_q")[2].cast("bigint").alias("p99_ms"),
        )
    )


def slowest_requests(log: DataFrame, k: int = 100) -> DataFrame:
    """Every request at least as slow as the k-th slowest, ties at the boundary included."""
    top = log.select("duration_ms").orderBy(F.col("duration_ms").desc()).limit(k)
    cutoff = top.agg(F.min("duration_ms").alias("d")).first()["d"]
    if cutoff is None:
        return log.limit(0)
    return log.filter(F.col("duration_ms") >= F.lit(cutoff))


RECOMMEND_ROUTE = "/recommend/<user_id>"
HISTORY_ROUTE = "/history/<user_id>"


def api_calls_per_user(log: DataFrame) -> DataFrame:
    """Recommendation and history lookups per user ID, the raw path text after the route prefix."""
    calls = log.filter(F.col("endpoint").isin(RECOMMEND_ROUTE, HISTORY_ROUTE))
    user = F.when(
        F.col("endpoint") == RECOMMEND_ROUTE, F.expr(f"substring(path, {len('/recommend/') + 1})")
    ).otherwise(F.expr(f"substring(path, {len('/history/') + 1})"))
    return (
        calls.withColumn("user_id", user)
        .groupBy("user_id")
        .agg(
            F.count_if(F.col("endpoint") == RECOMMEND_ROUTE).alias("recommend_calls"),
            F.count_if(F.col("endpoint") == HISTORY_ROUTE).alias("history_calls"),
            F.count_if(F.col("status") >= 400).alias("errors"),
            F.max("ts").alias("last_ts"),
        )
    )


def unmatched_paths(log: DataFrame) -> DataFrame:
    return (
        log.filter(F.col("endpoint").isNull())
        .groupBy("method", "path")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
