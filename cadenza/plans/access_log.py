"""Jobs over the API access log: the exporter's counters and histograms, error rates, slow requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.operators import http_metrics as hm
from cadenza.sources.tables import read_table


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "http_requests")


def request_stats(spark: SparkSession, root: str) -> DataFrame:
    return hm.request_stats(_log(spark, root))


_BUCKETS_SQL = ", ".join(
    [f"count(*) FILTER (WHERE duration_ms / 1000.0 <= {b})" for b in hm.DEFAULT_BUCKETS] + ["count(*)"]
)
REQUEST_STATS_SQL = f"""
SELECT method, path, status, count(*) AS request_count, sum(duration_ms / 1000.0) AS duration_sum_seconds,
       list_value({_BUCKETS_SQL}) AS bucket_counts
FROM http_requests GROUP BY method, path, status
"""


def request_totals(spark: SparkSession, root: str) -> DataFrame:
    return hm.request_totals(_log(spark, root))


REQUEST_TOTALS_SQL = "SELECT method, status, count(*) AS request_count FROM http_requests GROUP BY method, status"


def endpoint_error_rates(spark: SparkSession, root: str) -> DataFrame:
    return hm.endpoint_error_rates(_log(spark, root))


ENDPOINT_ERROR_RATES_SQL = """
SELECT date_trunc('hour', timezone('UTC', ts)) AS hour, endpoint, count(*) AS requests,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (WHERE status BETWEEN 400 AND 599) / count(*) AS error_rate
FROM http_requests GROUP BY 1, 2
"""


def endpoint_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return hm.endpoint_latency_quantiles(_log(spark, root))


def slowest_requests(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return hm.slowest_requests(_log(spark, root), k)


SLOWEST_REQUESTS_SQL = """
SELECT ts, method, path, endpoint, status, duration_ms FROM http_requests
WHERE duration_ms >= (SELECT min(duration_ms) FROM (SELECT duration_ms FROM http_requests ORDER BY duration_ms DESC LIMIT 100))
"""


def api_calls_per_user(spark: SparkSession, root: str) -> DataFrame:
    return hm.api_calls_per_user(_log(spark, root))


API_CALLS_PER_USER_SQL = """
WITH calls AS (
  SELECT CASE WHEN endpoint = '/recommend/<user_id>' THEN substring(path, 12) ELSE substring(path, 10) END AS user_id,
         endpoint, status, ts
  FROM http_requests WHERE endpoint IN ('/recommend/<user_id>', '/history/<user_id>')
)
SELECT user_id, count(*) FILTER (WHERE endpoint = '/recommend/<user_id>') AS recommend_calls,
       count(*) FILTER (WHERE endpoint = '/history/<user_id>') AS history_calls,
       count(*) FILTER (WHERE status >= 400) AS errors, max(ts) AS last_ts
FROM calls GROUP BY user_id
"""


def unmatched_paths(spark: SparkSession, root: str) -> DataFrame:
    return hm.unmatched_paths(_log(spark, root))


UNMATCHED_PATHS_SQL = """
SELECT method, path, count(*) AS requests, min(ts) AS first_ts, max(ts) AS last_ts
FROM http_requests WHERE endpoint IS NULL GROUP BY method, path
"""
