"""Starter ratings invented from catalog popularity, for training without real feedback.

For every listener, k is drawn uniformly from lo..hi (capped at the catalog
size) and k distinct catalog rows are drawn uniformly without replacement by
Floyd's algorithm (Bentley and Floyd, CACM 1987), run as a higher-order
``aggregate`` over k steps inside each row.  Positions are then resolved by
an equi-join on a dense row number of the catalog, never a cross join.  A
drawn row is rated min(2u + min(p/20, 3), 5) from the first-row popularity p
of its ID and a uniform u; NULL popularity yields no rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.hashing import DEFAULT_SEED, seeded_hash, uniform, uniform_int
from cadenza.operators.catalog import first_row_popularity, prior_bias
from cadenza.operators.numbering import number_rows


def sample_catalog_rows(
    users: DataFrame, catalog: DataFrame, lo: int = 5, hi: int = 15, seed: int = DEFAULT_SEED
) -> DataFrame:
    """user_id, src_pos, track_id: k distinct catalog rows per user."""
    numbered = number_rows(catalog.select("src_pos", "id"), [F.col("src_pos").asc()], "_pos", start=0)
    n = catalog.count()
    k = F.least(uniform_int(seed, "sample_size", lo, hi, F.col("user_id")), F.lit(n))

    def step(acc, j):
        t = seeded_hash(seed, "sample_pick", F.col("user_id"), j) % (j + F.lit(1))
        return F.when(F.array_contains(acc, t), F.concat(acc, F.array(j))).otherwise(F.concat(acc, F.array(t)))

    # Drawing takes much longer than reading, so a small file of users is dealt to all tasks first.
    tasks = int(users.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    drawn = users.select("user_id").repartition(tasks).withColumn("_k", k.cast("bigint"))
    drawn = drawn.filter(F.col("_k") > 0).select(
        "user_id",
        F.explode(
            F.aggregate(
                F.sequence(F.lit(n) - F.col("_k"), F.lit(n - 1).cast("bigint")),
                F.array().cast("array<bigint>"),
                step,
            )
        ).alias("_pos"),
    )
    # Spark takes the draws for as few as the users and would send them all to every executor.
    return drawn.join(numbered.hint("merge"), "_pos").select("user_id", "src_pos", F.col("id").alias("track_id"))


def bootstrap_ratings(
    users: DataFrame, catalog: DataFrame, lo: int = 5, hi: int = 15, seed: int = DEFAULT_SEED
) -> DataFrame:
    draws = sample_catalog_rows(users, catalog, lo, hi, seed)
    pop = first_row_popularity(catalog)
    u = uniform(seed, "rating_noise", F.col("user_id"), F.col("src_pos"))
    rating = F.least(F.lit(2.0) * u + prior_bias(F.col("popularity")), F.lit(5.0))
    return (
        draws.join(pop, "track_id", "left")
        .filter(F.col("popularity").isNotNull() & ~F.isnan("popularity"))
        .select("user_id", "track_id", rating.cast("float").alias("rating"))
    )
