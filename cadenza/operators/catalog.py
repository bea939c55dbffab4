"""Catalog operators: normalization, first-row lookups, popularity ranking, fallback pool.

Catalog IDs may repeat (reissues).  Lookups by ID take the row with the
lowest ``src_pos`` (first in file order); the ranking and the sampling pool
keep every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.numbering import number_rows

PUBLISHED_FIELDS = ["id", "name", "artist", "album", "genre"]


class CatalogSchemaError(ValueError):
    """The catalog lacks a column the published catalog cannot do without."""


def normalize_catalog(raw: DataFrame) -> DataFrame:
    """The published catalog: src_pos, id, name, artist, album, genre.

    ``artists`` is copied unchanged as ``artist`` (never split).  ``album`` and
    ``genre`` are '' only when the source has no such column at all; a NULL
    cell stays NULL.  Fails when ``id`` or ``name`` is missing.
    """
    cols = set(raw.columns)
    if "id" not in cols and "track_id" in cols:
        raw = raw.withColumnRenamed("track_id", "id")
        cols = set(raw.columns)
    missing = [c for c in ("id", "name") if c not in cols]
    if missing:
        raise CatalogSchemaError(f"catalog lacks required column(s): {', '.join(missing)}")

    def optional(name: str):
        return F.col(name).cast("string") if name in cols else F.lit("")

    artist = next((F.col(c) for c in ("artists", "artist") if c in cols), F.lit(None)).cast("string")
    return raw.select(
        F.col("src_pos").cast("bigint").alias("src_pos"),
        F.col("id").cast("string").alias("id"),
        F.col("name").cast("string").alias("name"),
        artist.alias("artist"),
        optional("album").alias("album"),
        optional("genre").alias("genre"),
    )


def first_rows(catalog: DataFrame) -> DataFrame:
    """One row per ID, with the columns of its lowest-src_pos row."""
    others = [c for c in catalog.columns if c not in ("id", "src_pos")]
    first = F.min_by(F.struct(*[F.col(c) for c in others]), F.col("src_pos"))
    return catalog.groupBy("id").agg(F.min("src_pos").alias("src_pos"), first.alias("_first")).select(
        "id", "src_pos", *[F.col(f"_first.{c}").alias(c) for c in others]
    )


def first_row_popularity(catalog: DataFrame) -> DataFrame:
    return (
        catalog.groupBy("id")
        .agg(F.min_by(F.struct("popularity"), F.col("src_pos")).alias("_p"))
        .select(F.col("id").alias("track_id"), F.col("_p.popularity").alias("popularity"))
    )


def duplicate_ids(catalog: DataFrame) -> DataFrame:
    return (
        catalog.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("src_pos").alias("first_src_pos"),
            F.min_by(F.struct("popularity"), F.col("src_pos")).alias("_p"),
        )
        .filter(F.col("n_rows") >= 2)
        .select(
            F.col("id").alias("track_id"),
            "n_rows",
            "first_src_pos",
            F.col("_p.popularity").alias("first_popularity"),
        )
    )


def catalog_shape(raw: DataFrame) -> DataFrame:
    """Row count and the number of source columns as read."""
    return raw.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(raw.columns)).cast("int").alias("n_columns")
    )


def popularity_ranking(catalog: DataFrame) -> DataFrame:
    """Every catalog row ranked by popularity descending (NULL last), then id, then src_pos.

    Numbering is distributed (range partitioning plus per-partition offsets),
    never a single-task window.
    """
    order = [F.col("popularity").desc_nulls_last(), F.col("id").asc(), F.col("src_pos").asc()]
    ranked = number_rows(catalog.select("src_pos", "id", "popularity"), order, "rank", start=1)
    return ranked.select(F.col("rank").cast("bigint"), F.col("id").alias("track_id"))


def default_pool(defaults: DataFrame) -> DataFrame:
    """The default titles as a pool: rank = pos."""
    return defaults.select(F.col("pos").cast("bigint").alias("rank"), F.col("title").alias("track_id"))


def fallback_pool(ranking: DataFrame | None, defaults: DataFrame, published: bool = True) -> DataFrame:
    """The published ranking if there is one, else the default titles; never a mix."""
    if published and ranking is not None:
        return ranking.select("rank", "track_id")
    return default_pool(defaults)


def popular_tracks(pool: DataFrame, k: int = 10) -> DataFrame:
    return pool.filter(F.col("rank") <= k).select("rank", "track_id")


def rating_prior(catalog: DataFrame) -> DataFrame:
    """Per catalog row, the rating bias min(p/20, 3) of its ID's first-row popularity."""
    p = first_row_popularity(catalog)
    return (
        catalog.select("src_pos", F.col("id").alias("track_id"))
        .join(p, "track_id", "left")
        .select("src_pos", "track_id", prior_bias(F.col("popularity")).alias("bias"))
    )


def prior_bias(popularity):
    """min(popularity / 20, 3); NULL (or NaN) popularity gives NULL."""
    return F.when(popularity.isNotNull() & ~F.isnan(popularity), F.least(popularity / F.lit(20.0), F.lit(3.0)))


def catalog_changes(old: DataFrame, new: DataFrame, prefs: DataFrame) -> DataFrame:
    """IDs that two catalogs differ in: track_id, change ('added', 'removed', 'changed') and n_lists.

    An ID stands for its first row.  It is changed if name, artist or
    popularity differ, where an empty text counts as NULL and NULLs are equal.
    ``n_lists`` counts the preference lists that hold the ID.  Both catalogs
    have src_pos, id, name, artist and popularity.
    """

    def compared(catalog: DataFrame, side: str) -> DataFrame:
        text = lambda name: F.nullif(F.col(name), F.lit("")).alias(name)
        narrow = catalog.where(F.col("id").isNotNull()).select("src_pos", "id", text("name"), text("artist"), "popularity")
        return first_rows(narrow).select("id", F.struct("name", "artist", "popularity").alias(side))

    both = compared(old, "old").join(compared(new, "new"), "id", "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~F.col("old").eqNullSafe(F.col("new")), "changed")
    changed = both.select(F.col("id").alias("track_id"), change.alias("change")).where("change is not null")
    lists = prefs.select(F.explode(F.array_distinct("tracks")).alias("track_id")).groupBy("track_id").agg(F.count("*").alias("n_lists"))
    return changed.join(lists, "track_id", "left").withColumn("n_lists", F.coalesce("n_lists", F.lit(0)).cast("bigint"))
