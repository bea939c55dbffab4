"""Groups of items that are linked directly or through others, without listing all pairs.

Items that may be linked share a bucket.  In a group of n alike items a bucket
has n * n / 2 pairs, but n - 1 links already hold the group together.  So each
bucket first compares its items with one of them, its pivot.  Buckets whose
items then belong to one group are done.  The others go on with a pivot from
another group, and after that all pairs that still could join two groups are
compared, so no link between groups is missed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.expressions import cut


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``group``, its smallest reachable node, for every node in ``links`` (``a``, ``b``).

    Each turn points all neighbours of a node to the smallest of them, first
    the larger ones, then the smaller ones, until every node but the smallest
    of its group has one link, and that leads there.
    """
    links = cut(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    while not _settled(links):
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        links = cut(smaller)
    return links.select(F.col("a").alias("node"), F.col("b").alias("group")).unionAll(links.select("b", "b").distinct())


def _settled(links: DataFrame) -> bool:
    """Whether no node has two smaller neighbours, or smaller and larger ones."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0").isEmpty()


def pivot_links(members: DataFrame, linked: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """All members but each bucket's smallest, its ``pivot``, and the links (``a``, ``b``) between them and it."""
    shared = members.groupBy("bucket").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).where("pivot != last").select("bucket", "pivot")
    left = cut(members.join(shared, "bucket").where("node != pivot"))
    return left, cut(linked(left.select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()))


def link_groups(members: DataFrame, linked: Callable[[DataFrame], DataFrame], rest: Callable[[DataFrame], DataFrame] | None = None, turns: int = 2) -> DataFrame:
    """``node`` and ``group`` for all nodes that are linked to another one.

    ``members`` (``bucket``, ``node``) names nodes at most once per bucket.
    ``linked`` keeps those rows of a DataFrame of distinct pairs (``a`` < ``b``)
    that are really linked.  ``rest``, if given, takes over after the first
    turn: from the open nodes (``family``, ``node``, ``group``) it returns links
    between groups; only nodes of one family can be linked.
    """
    left, links = pivot_links(members, linked)
    groups = connected_components(links)

    def still_open(members: DataFrame) -> DataFrame:
        """Members of buckets with several groups, and a pivot from one of these."""
        grouped = members.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
        several = grouped.groupBy("bucket").agg(F.min("group").alias("first"), F.max(F.struct("group", "node")).alias("pivot")).where("first != pivot.group")
        return cut(grouped.join(several.drop("first"), "bucket"))

    left = still_open(left.select("bucket", "node"))
    if rest and not left.isEmpty():
        first = left.groupBy("bucket").agg(F.min("node").alias("first"))
        families = connected_components(left.join(first, "bucket").select(F.col("first").alias("a"), F.col("node").alias("b"))).withColumnRenamed("group", "family")
        found = rest(left.select("node", "group").distinct().join(families, "node"))
        return connected_components(links.unionAll(found.select("a", "b")))
    for turn in range(turns):
        if left.isEmpty():
            break
        if turn < turns - 1:
            pairs = left.where("group != pivot.group").select(F.col("pivot.node").alias("x"), F.col("node").alias("y"))
        else:
            one, other = left.select("bucket", "group", F.col("node").alias("x")), left.select("bucket", F.col("group").alias("other"), F.col("node").alias("y"))
            pairs = one.join(other, "bucket").where("group < other").select("x", "y")
        links = cut(links.unionAll(linked(pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())))
        groups = connected_components(links)
        left = still_open(left.where("node != pivot.node").select("bucket", "node")) if turn < turns - 1 else left
    return groups
