"""Erasing users; IDs and texts are made up for these tests."""

import re

import pytest
from pyspark.sql import functions as F

from cadenza.plans import erasure
from cadenza.sources.tables import read_table

IDS = ["U7", "a-b", "é", "--", "x.*", r"q\E1", "u 8"]
TEXTS = ["U7", "/recommend/U7", "U77", "xU7", "éU7é", "U7-U7", "u7", "", None, "xa-b", "a-b.", "a-bc", "é", "aé", "/é/", "---", "a--", "x.*!", "xyz", r"q\E1", "u 8", "u 89", '{"user_id":"U7']


def test_whole_words_are_found(spark):
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "key int, text string")
    for ids in ([IDS[0]], IDS):
        found = erasure.naming(texts, spark.createDataFrame([(i,) for i in ids], "user_id string"))
        named = lambda t: any(re.search(f"(?<![A-Za-z0-9]){re.escape(i)}(?![A-Za-z0-9])", t) for i in ids)
        assert {r.key for r in found.collect()} == {i for i, t in enumerate(TEXTS) if t and named(t)}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_many_users_at_once(spark, request, folder, out_dir):
    root = request.getfixturevalue(folder)
    users = read_table(spark, root, "listeners").where(F.hash("user_id") % 3 == 0).select("user_id")
    report = {r.table_name: r for r in erasure.erase_users(spark, root, users, out_dir).collect()}
    for name, r in report.items():
        assert r.rows_removed > 0 and r.rows_removed + r.rows_kept == read_table(spark, root, name).count()
        assert read_table(spark, out_dir, name).columns == read_table(spark, root, name).columns
    again = erasure.erase_users(spark, out_dir, users, f"{out_dir}/again").collect()
    assert {r.table_name: (r.rows_removed, r.rows_kept) for r in again} == {n: (0, r.rows_kept) for n, r in report.items()}
