"""Taking tracks that can no longer be served out of users' lists and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def withdraw_tracks(lists: DataFrame, current: DataFrame, servable: DataFrame) -> DataFrame:
    """Each user's ``tracks`` and ``recommendation`` without values that ``servable`` (``track_id``) lacks.

    One row per user of either table.  Lists keep their order and repeats.  A
    withdrawn recommendation gives way to the first track left in the user's
    list, or to ``''``, which also stands for an empty stored value and always
    stays.  NULL means that the user has no row in that table.  ``new_tracks``
    and ``new_recommendation`` say whether a value was changed.

    Named tracks are made distinct before they meet the catalog, so a track
    that most lists name counts once there.
    """
    stored = current.select("user_id", F.col("recommendation").alias("_old"), F.lit(True).alias("_has_rec"))
    both = lists.select("user_id", F.col("tracks").alias("_list")).join(stored, "user_id", "full")
    none = F.array().cast("array<string>")
    values = F.array_distinct(F.array_compact(F.concat(F.coalesce("_list", none), F.array("_old"))))
    named = both.select("user_id", F.explode(values).alias("track_id"))
    gone = named.select("track_id").distinct().join(servable.select("track_id"), "track_id", "left_anti")
    by_user = named.join(gone, "track_id").groupBy("user_id").agg(F.collect_set("track_id").alias("_gone"))

    is_gone = lambda value: value.isNull() | F.array_contains(F.coalesce("_gone", none), value)
    left = both.join(by_user, "user_id", "left").withColumn("tracks", F.filter("_list", lambda t: ~is_gone(t)))
    stays = (F.col("_old") == "") | ~is_gone(F.col("_old"))
    served = F.when(stays, F.col("_old")).otherwise(F.coalesce(F.get("tracks", F.lit(0)), F.lit("")))
    result = left.withColumn("recommendation", F.when(F.col("_has_rec"), served))
    return result.select(
        "user_id",
        "tracks",
        "recommendation",
        (F.size("tracks") < F.size("_list")).alias("new_tracks"),
        (~F.col("recommendation").eqNullSafe(F.col("_old"))).alias("new_recommendation"),
    )
