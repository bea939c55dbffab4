"""Rendering published state as key-value cache entries, and reading it back.

Keys follow the serving cache layout:

* ``all_tracks``       JSON array of catalog records {id, name, artist, album, genre}
* ``fallback_tracks``  JSON array of every ranked track ID, in rank order
* ``prefs:<user>``     JSON array of the user's preference list
* ``rec:<user>``       the current recommendation as plain text
* ``history:<user>``   JSON array of the user's history, newest first

Per-user entries are rendered in parallel.  The two catalog-wide values are
single values by definition.  They are built in two levels: records are
rendered to JSON and joined into chunks of consecutive positions in parallel,
so the one final group only orders and joins the chunk strings, about
``rows / CHUNK_ROWS`` of them, instead of sorting every record in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Consecutive positions joined into one string before the final concatenation.
CHUNK_ROWS = 4096


def _ordered_join(order_col: str, text_col: str) -> F.Column:
    ordered = F.sort_array(F.collect_list(F.struct(order_col, text_col)))
    return F.array_join(F.transform(ordered, lambda x: x[text_col]), ",")


def _json_array_of(rendered: DataFrame, order_col: str, json_col: str, key: str) -> DataFrame:
    chunks = rendered.groupBy(F.floor(F.col(order_col) / CHUNK_ROWS).alias("_chunk")).agg(
        F.min(order_col).alias("_first"), _ordered_join(order_col, json_col).alias("_text")
    )
    joined = F.concat(F.lit("["), F.coalesce(_ordered_join("_first", "_text"), F.lit("")), F.lit("]"))
    return chunks.agg(joined.alias("value")).select(F.lit(key).alias("key"), "value")


def export_key_values(
    catalog: DataFrame, ranking: DataFrame, prefs: DataFrame, recs: DataFrame, history: DataFrame
) -> DataFrame:
    record = F.to_json(
        F.struct("id", "name", "artist", "album", "genre"), {"ignoreNullFields": "false"}
    )
    all_tracks = _json_array_of(catalog.select("src_pos", record.alias("_js")), "src_pos", "_js", "all_tracks")
    fallback = _json_array_of(
        ranking.select("rank", F.to_json(F.array("track_id")).alias("_one")).select(
            "rank", F.expr("substring(_one, 2, length(_one) - 2)").alias("_js")
        ),
        "rank",
        "_js",
        "fallback_tracks",
    )
    pref_rows = prefs.select(F.concat(F.lit("prefs:"), "user_id").alias("key"), F.to_json("tracks").alias("value"))
    rec_rows = recs.select(F.concat(F.lit("rec:"), "user_id").alias("key"), F.col("recommendation").alias("value"))
    hist_rows = history.select(
        F.concat(F.lit("history:"), "user_id").alias("key"), F.to_json("tracks").alias("value")
    )
    return all_tracks.unionByName(fallback).unionByName(pref_rows).unionByName(rec_rows).unionByName(hist_rows)


def restore_state(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-user state from cache entries, and the keys whose list value does not parse.

    Returns (user_id, prefs, recommendation, history) and (key, value).
    """
    kind = F.substring_index("key", ":", 1)
    user = F.expr("substring(key, length(substring_index(key, ':', 1)) + 2)")
    staged = entries.filter(F.col("key").contains(":")).select(
        kind.alias("_kind"), user.alias("user_id"), "key", "value"
    ).filter(F.col("_kind").isin("prefs", "rec", "history"))
    parsed = staged.withColumn(
        "_list",
        F.when(F.col("_kind") != "rec", F.from_json("value", "array<string>", {"mode": "PERMISSIVE"})),
    )
    # from_json is lenient about some inputs; a value parses when it is a JSON array.
    valid_array = F.coalesce(F.schema_of_variant(F.try_parse_json("value")).startswith("ARRAY"), F.lit(False))
    parsed = parsed.withColumn("_list", F.when(valid_array, F.col("_list")))
    bad = parsed.filter((F.col("_kind") != "rec") & F.col("_list").isNull()).select("key", "value")
    state = parsed.groupBy("user_id").agg(
        F.max_by(F.col("_list"), F.when(F.col("_kind") == "prefs", F.lit(1))).alias("prefs"),
        F.max_by(F.col("value"), F.when(F.col("_kind") == "rec", F.lit(1))).alias("recommendation"),
        F.max_by(F.col("_list"), F.when(F.col("_kind") == "history", F.lit(1))).alias("history"),
    )
    return state, bad
