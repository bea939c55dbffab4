"""Jobs over explicit feedback: loading, profiling, indexing, the split and the ALS model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.hashing import DEFAULT_SEED, TWO_POW_32, hash_sql
from cadenza.operators import catalog as cat
from cadenza.operators import model as mdl
from cadenza.operators import ratings as rt
from cadenza.plans import common
from cadenza.sources.tables import read_table


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_ratings")


def load_ratings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Usable rating triples; how many rows were left out is written to the table ``left_out``."""
    kept, dropped = rt.load_ratings(_raw(spark, root))
    common.published(spark, dropped, "load_ratings", "left_out", out)
    return kept


LOAD_RATINGS_SQL = """
SELECT user_id, track_id, CAST(rating AS FLOAT) AS rating FROM user_ratings
WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND rating IS NOT NULL
"""


def rating_value_profile(spark: SparkSession, root: str) -> DataFrame:
    return rt.rating_value_profile(_raw(spark, root))


RATING_VALUE_PROFILE_SQL = """
SELECT rating, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       CASE WHEN rating IS NOT NULL THEN rating * 2 = round(rating * 2) AND rating BETWEEN 0.5 AND 5 END AS on_scale
FROM user_ratings GROUP BY rating
"""


def repeated_rating_pairs(spark: SparkSession, root: str) -> DataFrame:
    return rt.repeated_rating_pairs(_raw(spark, root))


REPEATED_RATING_PAIRS_SQL = """
SELECT user_id, track_id, count(*) AS n_rows, count(*) FILTER (WHERE rating IS NULL) AS n_null,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM user_ratings GROUP BY user_id, track_id HAVING count(*) >= 2
"""


def _usable(spark: SparkSession, root: str) -> DataFrame:
    return _raw(spark, root).filter(F.col("rating").isNotNull())


def user_index_map(spark: SparkSession, root: str) -> DataFrame:
    return rt.index_map(_usable(spark, root), "user_id", "user_index")


USER_INDEX_MAP_SQL = """
SELECT user_id, CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) - 1 AS INTEGER) AS user_index
FROM user_ratings WHERE rating IS NOT NULL GROUP BY user_id
"""


def track_index_map(spark: SparkSession, root: str) -> DataFrame:
    return rt.index_map(_usable(spark, root), "track_id", "track_index")


TRACK_INDEX_MAP_SQL = """
SELECT track_id, CAST(row_number() OVER (ORDER BY count(*) DESC, track_id) - 1 AS INTEGER) AS track_index
FROM user_ratings WHERE rating IS NOT NULL GROUP BY track_id
"""


def train_test_split(spark: SparkSession, root: str, train_weight: float = 0.8, seed: int = DEFAULT_SEED) -> DataFrame:
    return rt.split_side(_usable(spark, root), train_weight, seed).select("user_id", "track_id", "rating", "side")


TRAIN_TEST_SPLIT_SQL = f"""
SELECT user_id, track_id, rating,
       CASE WHEN ({hash_sql(DEFAULT_SEED, 'split', 'user_id', 'track_id')} % {TWO_POW_32}) / {float(TWO_POW_32)} < 0.8
            THEN 'train' ELSE 'test' END AS side
FROM user_ratings WHERE rating IS NOT NULL
"""


def preference_lists(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Ordered lists from stand-in scores (each track's best rating by the user)."""
    return rt.best_rated_lists(_raw(spark, root), k)


# Each user's 10 best tracks by their highest rating, then track_id: stand-in model output.
BEST_RATED_LISTS_CTE = """
WITH scores AS (
  SELECT user_id, track_id, max(rating) AS score FROM user_ratings WHERE rating IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, track_id) AS r FROM scores
), lists AS (
  SELECT user_id, list(track_id ORDER BY r) AS tracks FROM ranked WHERE r <= 10 GROUP BY user_id
)
"""
PREFERENCE_LISTS_SQL = BEST_RATED_LISTS_CTE + "SELECT user_id, tracks FROM lists"


def _fitted(spark: SparkSession, root: str, seed: int = DEFAULT_SEED, max_iter: int | None = None):
    settings = mdl.ModelSettings(seed=seed)
    prepared = mdl.prepare(_raw(spark, root), settings)
    return mdl.fit(prepared, settings, max_iter), prepared


def als_factors(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    model, prepared = _fitted(spark, root, seed)
    return mdl.factors(model, prepared)


def top10_per_user(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    model, prepared = _fitted(spark, root, seed)
    return mdl.top_k(model, prepared, 10)


def recommendation_quality(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Whether trained lists hold more of their users' held-out tracks than the popular list does."""
    model, prepared = _fitted(spark, root, seed)
    return mdl.ranking_quality(mdl.top_k(model, prepared, 10), prepared.held_out, cat.popular_tracks(common.pool(spark, root)))


def score_pairs(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    model, prepared = _fitted(spark, root, seed)
    return mdl.test_pairs(model, prepared)


def holdout_rmse(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    model, prepared = _fitted(spark, root, seed)
    return mdl.holdout_rmse(model, prepared)


def als_training_loss(spark: SparkSession, root: str, max_iter: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Training RMSE after each iteration.

    Fits with the same seed start from the same factors, so the model fitted
    for i iterations is the state of the full fit after iteration i.
    """
    settings = mdl.ModelSettings(seed=seed, max_iter=max_iter)
    prepared = mdl.prepare(_raw(spark, root), settings)
    prepared.indexed.persist()
    parts = []
    for i in range(1, max_iter + 1):
        model = mdl.fit(prepared, settings, max_iter=i)
        parts.append(mdl.train_rmse(model, prepared).select(F.lit(i).cast("int").alias("iteration"), "train_rmse"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
