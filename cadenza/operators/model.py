"""Collaborative filtering with MLlib's alternating least squares.

Users and tracks are indexed densely (most frequent first), the seeded split
keeps about 80% of (user, track) pairs for training, and an explicit-feedback,
non-negative ALS of rank 10 is fitted for 5 iterations with regularization
0.1.  MLlib's blocked solver does the fitting; the block count is exposed for
large clusters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.hashing import DEFAULT_SEED
from cadenza.llm.expressions import cut, sent_if_small
from cadenza.operators.best_scores import best_scores
from cadenza.operators.ratings import index_map, split_side

RATINGS_PER_BLOCK = 5_000_000
#: Rows with an ID or factors that are sent to all executors at most.
NAMED_ROWS = 100_000


@dataclass(frozen=True)
class ModelSettings:
    rank: int = 10
    max_iter: int = 5
    reg_param: float = 0.1
    #: Whether ratings are counts of something done: then all pairs that don't occur count as zeros of weight 1, the others as ones of weight 1 + count.
    implicit: bool = False
    seed: int = DEFAULT_SEED
    train_weight: float = 0.8
    num_blocks: int | None = None


@dataclass
class PreparedRatings:
    indexed: DataFrame  # user_id, track_id, rating, user_index, track_index, side
    user_map: DataFrame
    track_map: DataFrame
    usable: DataFrame  # the ratings as given, without those that are NULL, and side

    @property
    def train(self) -> DataFrame:
        return self.indexed.filter(F.col("side") == "train")

    @property
    def test(self) -> DataFrame:
        return self.indexed.filter(F.col("side") == "test")

    @property
    def held_out(self) -> DataFrame:
        """``test`` without indexes, which takes no joins."""
        return self.usable.filter((F.col("side") == "test") & F.col("user_id").isNotNull() & F.col("track_id").isNotNull())


def prepare(ratings: DataFrame, settings: ModelSettings = ModelSettings()) -> PreparedRatings:
    """Index IDs on all usable ratings (before the split) and mark each row's side."""
    usable = ratings.filter(F.col("rating").isNotNull()).select(
        F.col("user_id").cast("string"), F.col("track_id").cast("string"), F.col("rating").cast("float")
    )
    usable = split_side(usable, settings.train_weight, settings.seed)
    user_map = index_map(usable, "user_id", "user_index")
    track_map = index_map(usable, "track_id", "track_index")
    indexed = usable.join(user_map, "user_id").join(track_map, "track_id")
    return PreparedRatings(indexed, user_map, track_map, usable)


def als(settings: ModelSettings, blocks: int, max_iter: int | None = None) -> ALS:
    return ALS(
        userCol="user_index",
        itemCol="track_index",
        ratingCol="rating",
        rank=settings.rank,
        maxIter=max_iter or settings.max_iter,
        regParam=settings.reg_param,
        nonnegative=True,
        implicitPrefs=settings.implicit,
        alpha=1.0,
        coldStartStrategy="drop",
        seed=settings.seed,
        numUserBlocks=blocks,
        numItemBlocks=blocks,
    )


def fit(prepared: PreparedRatings, settings: ModelSettings = ModelSettings(), max_iter: int | None = None) -> ALSModel:
    # MLlib's ten blocks would be all the parallelism there is, however many ratings there are.
    blocks = settings.num_blocks or max(10, prepared.usable.count() // RATINGS_PER_BLOCK)
    # Fitting reads its input more than once.
    rows = prepared.train.select("user_index", "track_index", "rating").persist()
    try:
        return als(settings, blocks, max_iter).fit(rows)
    finally:
        rows.unpersist()


def factors(model: ALSModel, prepared: PreparedRatings) -> DataFrame:
    """kind ('user' or 'track'), original id, features (ARRAY<FLOAT>)."""
    users = model.userFactors.join(
        prepared.user_map.withColumnRenamed("user_index", "id"), "id"
    ).select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "features")
    tracks = model.itemFactors.join(
        prepared.track_map.withColumnRenamed("track_index", "id"), "id"
    ).select(F.lit("track").alias("kind"), F.col("track_id").alias("id"), "features")
    return users.unionByName(tracks)


def _support(features: Column) -> Column:
    """One bit per factor that isn't zero."""
    bits = F.transform(features, lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("bigint"), i)).otherwise(F.lit(0)))
    return F.aggregate(bits, F.lit(0).cast("bigint"), lambda s, b: s + b)


def unrelated_tracks(model: ALSModel, prepared: PreparedRatings, k: int) -> DataFrame:
    """For the factors that a user has (``wanted``), ``unrelated``: the k first tracks by ID that have none of them, which is a score of 0.

    What is related only depends on which factors aren't zero, and of these
    combinations there are few, however many users and tracks there are.
    """
    by_id = lambda group: F.row_number().over(Window.partitionBy(group).orderBy("track_id"))
    tracks = model.itemFactors.select(F.col("id").alias("track_index"), _support(F.col("features")).alias("held")).join(prepared.track_map, "track_index")
    tracks = tracks.withColumn("_r", by_id("held")).filter(F.col("_r") <= k).select("held", "track_id")
    wanted = model.userFactors.select(_support(F.col("features")).alias("wanted")).distinct()
    offered = wanted.join(tracks, F.col("wanted").bitwiseAND(F.col("held")) == 0).withColumn("_r", by_id("wanted")).filter(F.col("_r") <= k)
    return offered.groupBy("wanted").agg(F.sort_array(F.collect_list("track_id")).alias("unrelated"))


def best_tracks(model: ALSModel, prepared: PreparedRatings, k: int = 10) -> DataFrame:
    """Each trained user's k best trained tracks: user_id and ``best``, an array of track_id and predicted_rating (not clipped).

    Tracks with equal factors tie for every user.  So users are compared with
    sets of equal tracks, each set offers its k smallest IDs, and of these the
    user's best k are taken.  Users with fewer get tracks with a score of 0 by ID.
    """
    items = model.itemFactors
    found = cut(best_scores(model.userFactors, items.groupBy("features").agg(F.min("id").alias("id")), k).withColumnRenamed("track_index", "set"))
    # Most users share their best tracks, so only a few sets need the IDs of their tracks.
    met = sent_if_small(cut(found.select(F.col("set").alias("id")).distinct()))
    named = sent_if_small(cut(items.join(met, "id").select(F.col("id").alias("set"), "features")), NAMED_ROWS)
    equal = sent_if_small(cut(items.join(named, "features").select(F.col("id").alias("track_index"), "set")))
    by_id = F.row_number().over(Window.partitionBy("set").orderBy("track_id"))
    offered = cut(prepared.track_map.join(equal, "track_index").withColumn("_r", by_id).filter(F.col("_r") <= k).select("set", "track_id"))

    scored = found.join(sent_if_small(offered, NAMED_ROWS), "set")
    in_order = F.sort_array(F.collect_list(F.struct((-F.col("rating")).alias("less"), "track_id")))
    related = scored.groupBy("user_index").agg(F.slice(in_order, 1, k).alias("related"))
    users = model.userFactors.select(F.col("id").alias("user_index"), _support(F.col("features")).alias("wanted"))
    users = users.join(sent_if_small(cut(unrelated_tracks(model, prepared, k)), NAMED_ROWS), "wanted", "left").join(related, "user_index", "left")
    rated = lambda track, rating: F.struct(track.alias("track_id"), rating.cast("float").alias("predicted_rating"))
    parts = (F.transform("related", lambda x: rated(x["track_id"], -x["less"])), F.transform("unrelated", lambda x: rated(x, F.lit(0.0))))
    best = F.slice(F.concat(*(F.coalesce(part, F.array().cast("array<struct<track_id:string,predicted_rating:float>>")) for part in parts)), 1, k)
    return users.select("user_index", best.alias("best")).join(prepared.user_map, "user_index").filter(F.size("best") > 0).select("user_id", "best")


def top_k(model: ALSModel, prepared: PreparedRatings, k: int = 10) -> DataFrame:
    """``best_tracks`` with a row for each track: user_id, track_id, predicted_rating."""
    return best_tracks(model, prepared, k).select("user_id", F.inline("best"))


def top_lists(model: ALSModel, prepared: PreparedRatings, k: int = 10) -> DataFrame:
    """``best_tracks`` without the scores: user_id and ``tracks``, best first."""
    return best_tracks(model, prepared, k).select("user_id", F.col("best.track_id").alias("tracks"))


def score_pairs(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Predicted rating for (user_index, track_index) pairs; pairs with an unseen side are dropped."""
    return model.transform(pairs).withColumnRenamed("prediction", "predicted_rating")


def test_pairs(model: ALSModel, prepared: PreparedRatings) -> DataFrame:
    """Distinct test pairs with their mean rating and a prediction, where both sides have factors."""
    pairs = prepared.test.groupBy("user_id", "track_id", "user_index", "track_index").agg(
        F.avg("rating").cast("double").alias("rating")
    )
    return score_pairs(model, pairs).select(
        "user_id", "track_id", "rating", F.col("predicted_rating").cast("float")
    )


def holdout_rmse(model: ALSModel, prepared: PreparedRatings) -> DataFrame:
    test = prepared.test.select("user_index", "track_index", "rating")
    scored = model.setColdStartStrategy("nan").transform(test)
    model.setColdStartStrategy("drop")
    ok = ~F.isnan("prediction")
    return scored.agg(
        F.count_if(ok).alias("n_scored"),
        F.count_if(~ok).alias("n_dropped"),
        F.sqrt(F.avg(F.when(ok, F.pow(F.col("prediction") - F.col("rating"), 2)))).cast("double").alias("rmse"),
    )


def train_rmse(model: ALSModel, prepared: PreparedRatings) -> DataFrame:
    scored = model.transform(prepared.train.select("user_index", "track_index", "rating"))
    return scored.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2))).cast("double").alias("train_rmse"))


def ranking_quality(lists: DataFrame, held_out: DataFrame, popular: DataFrame) -> DataFrame:
    """How many held-out pairs each user's own list holds ('model'), and how many one list for all does ('popular').

    ``lists`` and ``held_out`` have user_id and track_id, ``popular`` has a few
    track_ids.  Only users with a list and a held-out pair count, and repeated
    pairs count once.  ``hit_rate`` is NULL without pairs.
    """
    own = lists.groupBy("user_id").agg(F.collect_set("track_id").alias("_own"))
    common = popular.select("track_id").distinct().withColumn("_popular", F.lit(True))
    targets = held_out.select("user_id", "track_id").distinct().join(own, "user_id").join(F.broadcast(common), "track_id", "left")
    hits = {"model": F.array_contains("_own", F.col("track_id")), "popular": F.col("_popular")}
    counts = targets.agg(F.countDistinct("user_id").alias("users"), F.count("*").alias("targets"), *(F.count_if(c).alias(n) for n, c in hits.items()))
    rows = F.inline(F.array(*(F.struct(F.lit(n).alias("source"), F.col(n).alias("hits")) for n in hits)))
    return counts.select("users", "targets", rows).select("source", "users", "targets", "hits", F.try_divide("hits", "targets").alias("hit_rate"))
