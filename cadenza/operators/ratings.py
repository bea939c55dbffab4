"""Rating triples: loading, profiling, dense ID indexes and the seeded train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.hashing import DEFAULT_SEED, uniform
from cadenza.operators.numbering import number_rows


def load_ratings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed ratings (user_id, track_id STRING; rating FLOAT) and a one-row count of rows left out.

    Rows with a NULL in any of the three columns cannot train a model and are
    left out; repeats are kept as separate observations.
    """
    typed = raw.select(
        F.col("user_id").cast("string").alias("user_id"),
        F.col("track_id").cast("string").alias("track_id"),
        F.col("rating").cast("float").alias("rating"),
    )
    usable = F.col("user_id").isNotNull() & F.col("track_id").isNotNull() & F.col("rating").isNotNull()
    kept = typed.filter(usable)
    dropped = typed.agg(F.count_if(~F.coalesce(usable, F.lit(False))).alias("n_dropped_null"))
    return kept, dropped


def rating_value_profile(raw: DataFrame) -> DataFrame:
    on_scale = (F.col("rating") * 2 == F.round(F.col("rating") * 2)) & F.col("rating").between(0.5, 5.0)
    return raw.groupBy("rating").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("user_id").alias("n_users")
    ).withColumn("on_scale", F.when(F.col("rating").isNotNull(), on_scale))


def repeated_rating_pairs(raw: DataFrame) -> DataFrame:
    return (
        raw.groupBy("user_id", "track_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("rating").isNull()).alias("n_null"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
        .filter(F.col("n_rows") >= 2)
    )


def index_map(ratings: DataFrame, id_col: str, index_col: str) -> DataFrame:
    """Dense 0-based indexes: most frequent first, ties by ID ascending.

    Frequencies come from a partial aggregation; numbering is distributed
    (no label list on the driver, no single-task window).
    """
    counts = ratings.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n"))
    numbered = number_rows(counts, [F.col("_n").desc(), F.col(id_col).asc()], index_col, start=0)
    return numbered.select(id_col, F.col(index_col).cast("int"))


def split_side(ratings: DataFrame, train_weight: float = 0.8, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``side``: each distinct (user, track) pair lands on 'train' with probability ``train_weight``.

    The draw is a hash of seed and pair, so repeated rows share a side and the
    split does not depend on partitioning or row order.
    """
    u = uniform(seed, "split", F.col("user_id"), F.col("track_id"))
    return ratings.withColumn("side", F.when(u < F.lit(train_weight), F.lit("train")).otherwise(F.lit("test")))


def best_rated_lists(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Per user, up to k distinct tracks by their highest rating, then track_id: stand-in scores as lists."""
    scores = ratings.filter(F.col("rating").isNotNull()).groupBy("user_id", "track_id").agg(
        F.max("rating").alias("score")
    )
    return top_k_lists(scores, "score", k)


def top_k_lists(scores: DataFrame, score_col: str, k: int = 10) -> DataFrame:
    """Per user, the k best tracks by score descending, then track_id ascending, as an ordered list."""
    w = Window.partitionBy("user_id").orderBy(F.col(score_col).desc(), F.col("track_id").asc())
    top = scores.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
    return top.groupBy("user_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_r", "track_id"))), lambda x: x["track_id"]).alias(
            "tracks"
        )
    )
