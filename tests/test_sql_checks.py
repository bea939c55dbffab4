"""Each job against its plain-SQL statement, run in DuckDB over the same Parquet tables."""

import duckdb
import pytest

from cadenza.plans import access_log, catalog_jobs, erasure, feedback, listening, publishing, serving_jobs
from cadenza.streaming import history_lookup
from cadenza.streaming import jobs as streaming
from tests.conftest import assert_same_rows, normalize_rows, spark_rows

TABLES = [
    "track_catalog", "listeners", "user_ratings", "listen_log", "rec_requests",
    "http_requests", "prior_prefs", "prior_recs", "history_snapshot", "default_titles",
]


def _pairs():
    for module in (listening, catalog_jobs, access_log, feedback, serving_jobs, publishing, erasure, streaming, history_lookup):
        for name in dir(module):
            if not name.endswith("_SQL"):
                continue
            job = getattr(module, name[:-4].lower(), None)
            if callable(job):
                yield pytest.param(job, getattr(module, name), id=name[:-4].lower())


def _duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", list(_pairs()))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, folder):
    from tests.conftest import DATA_DIR

    root = f"{DATA_DIR}/{folder}"
    got_df = job(spark, root)
    con = _duck(root)
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    expected = normalize_rows(result.fetchall())
    assert got_df.columns == columns
    assert_same_rows(spark_rows(got_df), expected)
