"""Published state that changes while events come in: each event meets the release valid at its seq.

A release is valid from the seq it was published at until the next one of the
same kind.  For preference lists that is the next list of the same user, so a
publish only ends the lists of the users it covers.  Rankings are valid for
everyone; all of them form one pool, one behind the other, and a random pick
falls into the part that was valid.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_valid_lists(events: DataFrame, releases: DataFrame) -> DataFrame:
    """``events`` with ``_tracks``, the user's list of the latest release up to the event's seq, if there is one.

    ``releases`` has ``user_id``, ``tracks`` and ``seq``.  A user has a row per
    release, so a join on the user never multiplies more than that.
    """
    until = F.lead("seq").over(Window.partitionBy("user_id").orderBy("seq"))
    valid = releases.select(F.col("user_id").alias("_user"), F.col("tracks").alias("_tracks"), F.col("seq").alias("_from"), until.alias("_until"))
    current = (F.col("user_id") == F.col("_user")) & (F.col("seq") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("seq") < F.col("_until")))
    return events.join(valid, current, "left").drop("_user", "_from", "_until")


@dataclass
class RankingReleases:
    """Rankings by the seq from which each is valid; the first one is also valid before."""

    releases: list[tuple[int, DataFrame]]

    def __post_init__(self) -> None:
        self.releases.sort(key=lambda r: r[0])
        self.sizes = [ranking.count() for _, ranking in self.releases]

    def pool(self) -> DataFrame:
        """All entries (``rank``, ``track_id``), those of later releases behind those of earlier ones."""
        parts = [ranking.select((F.col("rank") + sum(self.sizes[:i])).alias("rank"), "track_id") for i, (_, ranking) in enumerate(self.releases)]
        pool = parts[0]
        for part in parts[1:]:
            pool = pool.unionByName(part)
        return pool

    def rank(self, pick: Callable[[int], Column]) -> Column:
        """The pool entry for the event's ``seq``, where ``pick`` chooses one from a ranking of a given size."""
        found = pick(self.sizes[0])
        for i, (since, _) in enumerate(self.releases[1:], 1):
            found = F.when(F.col("seq") >= since, pick(self.sizes[i]) + sum(self.sizes[:i])).otherwise(found)
        return found
