"""Each user's best-scoring tracks, found without scoring every pair of user and track.

Tracks are put into blocks by the length of their factor vectors, longest
first.  As no factor is negative, no track of a block scores more for a user
than a track would that had the block's largest value of every factor, nor
more than the product of the user's length and the longest track's.  And the
k-th best score among any tracks, here a few hundred leading ones, is a score
that all of the user's k best tracks reach.  So each user is only compared
with the blocks that can reach it, which are few however many tracks there
are, unless all tracks are about equally long.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.numbering import number_rows

BLOCK_TRACKS = 1024
LEADERS = 512
LEADERS_PER_FACTOR = 64
#: Bounds and scores are rounded differently.
SLACK = 1 - 1e-5
#: Blocks whose users are held at a time.
BLOCKS_AT_ONCE = 64
#: Users that one task compares with a block.
USERS_PER_SHARE = 50_000


def _leading(ranked: DataFrame, rank: int) -> np.ndarray:
    """The longest tracks and those with the largest value of each factor, every vector once."""
    tops = [ranked.orderBy(F.desc("length")).limit(LEADERS)]
    tops += [ranked.orderBy(F.desc(F.get("features", F.lit(i)))).limit(LEADERS_PER_FACTOR) for i in range(rank)]
    rows = reduce(DataFrame.union, (t.select("features") for t in tops)).distinct().collect()
    return np.array([r["features"] for r in rows])


def deal_blocks(chosen: DataFrame, blocks: DataFrame) -> DataFrame:
    """``chosen`` joined with ``blocks``, so that no task gets all users of a block.

    Nearly all users are compared with the block of the longest tracks.  A block
    is copied for every ``USERS_PER_SHARE`` of its users, and each row of
    ``chosen`` goes to one of the copies.
    """
    shares = F.ceil(F.sum(F.octet_length("least")) / (8 * USERS_PER_SHARE)).cast("int").alias("shares")
    # One row per thousand tracks.
    load = chosen.groupBy("block").agg(shares).checkpoint()
    total = load.agg(F.sum("shares")).first()[0] or 1
    tasks = min(total, int(chosen.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    copies = blocks.join(F.broadcast(load), "block").withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))).drop("shares")
    dealt = chosen.join(F.broadcast(load), "block").withColumn("share", F.pmod(F.xxhash64("users"), F.col("shares")).cast("int")).drop("shares")
    # These rows are few and take long, so their tasks aren't merged by size.
    return dealt.repartition(tasks, "block", "share").join(copies.repartition(tasks, "block", "share"), ["block", "share"])


def best_scores(users: DataFrame, tracks: DataFrame, k: int) -> DataFrame:
    """user_index, track_index and rating of every pair that can be among the user's k best.

    ``users`` and ``tracks`` have id and features, all non-negative, and no two
    tracks have the same features.  Scores of 0 are left out; ties for the k-th
    place are all kept, and some pairs behind it may be there, too.
    """

    def kth_best(scores: np.ndarray) -> np.ndarray:
        """Per row the k-th best score, or 0 where there are fewer."""
        return np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else np.zeros(len(scores))

    def pack(tracks: pd.DataFrame) -> pd.DataFrame:
        factors = np.stack(tracks["features"].to_numpy()).astype(np.float32)
        row = {
            "block": tracks["block"].iloc[0],
            "tracks": tracks["id"].to_numpy(np.int32).tobytes(),
            "track_factors": factors.tobytes(),
            "peak": factors.max(axis=0),
            "longest": tracks["length"].max(),
        }
        return pd.DataFrame([row])

    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    ranked = number_rows(tracks.select("id", "features", length.alias("length")), [F.desc("length"), F.col("id")], "_pos", start=0)
    blocks = (
        ranked.withColumn("block", F.floor(F.col("_pos") / BLOCK_TRACKS))
        .groupBy("block")
        .applyInPandas(pack, "block long, tracks binary, track_factors binary, peak array<float>, longest double")
        .checkpoint()
    )
    # One row per thousand tracks.
    bounds = blocks.select("block", "peak", "longest").collect()
    if not bounds:
        return users.sparkSession.createDataFrame([], "user_index int, track_index int, rating float")
    numbers, peaks, longest = (np.array(column) for column in zip(*bounds))
    leading = _leading(ranked, peaks.shape[1])

    def choose_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, factors = batch["id"].to_numpy(np.int32), np.stack(batch["features"].to_numpy()).astype(np.float64)
            least = kth_best(factors @ leading.T) * SLACK
            lengths = np.linalg.norm(factors, axis=1)
            for start in range(0, len(numbers), BLOCKS_AT_ONCE):
                part = slice(start, start + BLOCKS_AT_ONCE)
                reach = np.minimum(factors @ peaks[part].T, np.outer(lengths, longest[part]))
                meets = ((reach >= least[:, None]) & (reach > 0)).T
                yield pd.DataFrame(
                    [(n, ids[m].tobytes(), factors[m].astype(np.float32).tobytes(), least[m].tobytes()) for n, m in zip(numbers[part], meets) if m.any()],
                    columns=["block", "users", "user_factors", "least"],
                )

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                user_ids, track_ids = np.frombuffer(row.users, np.int32), np.frombuffer(row.tracks, np.int32)
                left = np.frombuffer(row.user_factors, np.float32).reshape(len(user_ids), -1).astype(np.float64)
                right = np.frombuffer(row.track_factors, np.float32).reshape(len(track_ids), -1).astype(np.float64)
                scores = (left @ right.T).astype(np.float32)
                found = (scores >= np.frombuffer(row.least)[:, None]) & (scores > 0)
                crowded = np.flatnonzero(found.sum(axis=1) > k)
                found[crowded] &= scores[crowded] >= kth_best(scores[crowded])[:, None]
                u, t = np.nonzero(found)
                yield pd.DataFrame({"user_index": user_ids[u], "track_index": track_ids[t], "rating": scores[u, t]})

    chosen = users.select("id", "features").mapInPandas(choose_blocks, "block long, users binary, user_factors binary, least binary").checkpoint()
    return deal_blocks(chosen, blocks.select("block", "tracks", "track_factors")).mapInPandas(score, "user_index int, track_index int, rating float")
