"""Removing users from every log and state table, as a deletion request asks for.

A table with user IDs loses the rows of the given ones.  Logs that hold texts
lose each row that names a given ID as a whole word, readable or not.  Texts
are split into words and joined with the IDs, so 100,000 IDs take about as long
as 1,000.  A few IDs are first looked for as plain text, which spares most texts
the splitting.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.listens import accepted_listens
from cadenza.plans.common import run_folder
from cadenza.plans.listening import CLASSIFIED_LISTENS_CTE
from cadenza.sources.tables import read_table, table_path

BY_USER = ("listeners", "user_ratings", "rec_requests", "prior_prefs", "prior_recs", "history_snapshot")
OTHERS = "[^A-Za-z0-9]+"
#: So many IDs are looked for one by one before texts are split.
FEW_IDS = 50


def naming(texts: DataFrame, users: DataFrame) -> DataFrame:
    """The distinct ``key`` of ``texts`` (``key``, ``text``) that hold one of the user IDs as a whole word.

    That is a place without an ASCII letter or digit right before or behind it.
    """
    few = [row["user_id"] for row in users.select("user_id").limit(FEW_IDS + 1).collect()]
    if len(few) <= FEW_IDS:
        texts = texts.where(reduce(or_, (F.col("text").contains(F.lit(user)) for user in few), F.lit(False)))
    runs = lambda text: F.array_remove(F.split(text, OTHERS), "")
    others = lambda text: F.split(F.regexp_replace(text, "[A-Za-z0-9]+", ""), "")
    # An ID that is named has its own words there too.  One without letters and digits is looked for by a character.
    ids = users.select("user_id", F.coalesce(F.get(runs(F.col("user_id")), 0), F.left("user_id", F.lit(1))).alias("word"))
    signs = not ids.where(~F.col("word").rlike("^[A-Za-z0-9]")).isEmpty()
    words = F.concat(runs(F.col("text")), others(F.col("text"))) if signs else runs(F.col("text"))
    found = texts.select("key", "text", F.explode(F.array_distinct(words)).alias("word")).join(ids, "word")
    literal = F.concat(F.lit(r"\Q"), F.replace("user_id", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    whole = F.rlike("text", F.concat(F.lit("(?<![A-Za-z0-9])"), literal, F.lit("(?![A-Za-z0-9])")))
    plain = (F.col("word") == F.col("user_id")) & F.col("word").rlike("^[A-Za-z0-9]")
    return found.where(plain | whole).select("key").distinct()


def without_users(spark: SparkSession, root: str, users: DataFrame) -> dict[str, DataFrame]:
    """Each table below ``root`` without the rows of ``users`` (``user_id``)."""
    users = users.select("user_id").where("user_id is not null and user_id != ''").distinct()
    kept = {name: read_table(spark, root, name).join(users, "user_id", "left_anti").select(*read_table(spark, root, name).columns) for name in BY_USER}
    log = read_table(spark, root, "listen_log")
    # Rows with the same seq are copies of each other.
    theirs = accepted_listens(log).join(users, "user_id", "left_semi").select(F.col("seq").alias("key"))
    named = naming(log.select(F.col("seq").alias("key"), F.col("body").alias("text")), users)
    kept["listen_log"] = _without(log, F.col("seq"), theirs.unionByName(named))
    access = read_table(spark, root, "http_requests")
    paths = access.select(F.col("path").alias("key"), F.col("path").alias("text")).distinct()
    kept["http_requests"] = _without(access, F.col("path"), naming(paths, users))
    return kept


def _without(table: DataFrame, key: Column, removed: DataFrame) -> DataFrame:
    return table.join(removed.distinct(), key == F.col("key"), "left_anti")


def erase_users(spark: SparkSession, root: str, user_ids: Iterable[str] | DataFrame = ("U7",), out: str | None = None) -> DataFrame:
    """Write every table without the given users, and report how many rows were removed and kept.

    The tables below ``root`` stay as they are; the new ones have the same
    names below ``out``, so other jobs can read them instead.
    """
    folder = run_folder(spark, "erase_users", out)
    users = user_ids if isinstance(user_ids, DataFrame) else spark.createDataFrame([(u,) for u in user_ids], "user_id string")
    report = []
    for name, kept in without_users(spark, root, users).items():
        kept.write.parquet(table_path(folder, name))
        rows = read_table(spark, folder, name).count()
        report.append((name, read_table(spark, root, name).count() - rows, rows))
    return spark.createDataFrame(report, "table_name STRING, rows_removed BIGINT, rows_kept BIGINT")


# The same for U7 alone, by a search through every text.
ERASE_USERS_SQL = CLASSIFIED_LISTENS_CTE + ", checked AS (" + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, user_id = 'U7' AS removed FROM {name}" for name in BY_USER
) + r"""
  UNION ALL SELECT 'listen_log', regexp_matches(body, '(^|[^A-Za-z0-9])U7([^A-Za-z0-9]|$)')
                                 OR seq IN (SELECT seq FROM accepted WHERE user_id = 'U7') FROM listen_log
  UNION ALL SELECT 'http_requests', regexp_matches(path, '(^|[^A-Za-z0-9])U7([^A-Za-z0-9]|$)') FROM http_requests
)
SELECT table_name, count(*) FILTER (WHERE removed) AS rows_removed, count(*) FILTER (WHERE removed IS NOT TRUE) AS rows_kept
FROM checked GROUP BY table_name
"""
