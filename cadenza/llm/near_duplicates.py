"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

A MinHash signature usually takes one permutation per coordinate.  Here two
make all of them: the first scatters a text's shingles, the second is shifted
by one more place for every coordinate.  Bands of the signature put similar
documents into shared buckets, and similarity is then confirmed on whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.expressions import cut, sent_if_small
from cadenza.llm.linking import link_groups
from cadenza.llm.words import mix, shingles, slices

# Bands of 5 coordinates: documents of similarity 0.85 share none of 28 with a chance of 1 in 13 million, of 0.8 in 70,000.
BANDS, ROWS = 28, 5
# Sets that one task compares with each other hold about so many shingles.
BLOCK = 500_000
_ODD = np.uint64(0xD6E8FEB86659FD93)


def signatures(hashes: np.ndarray, offsets: np.ndarray, coordinates: int) -> np.ndarray:
    """One row per set that isn't empty: its MinHash coordinates."""
    starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    scattered = mix(hashes * _ODD)
    found = np.empty((len(starts), coordinates), np.uint64)
    for k in range(coordinates):
        moved = (scattered + np.uint64(k)) * _ODD  # the second permutation, shifted by k
        moved ^= moved >> np.uint64(32)
        moved *= _ODD
        found[:, k] = np.minimum.reduceat(moved, starts) if len(starts) else 0
    return found


def _signed(texts: pa.Array, size: int, bands: int, rows: int) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray], np.ndarray]:
    """Per text: number of shingles, two sums that tell sets apart, and for sets that aren't empty a key per band."""
    hashes, offsets = shingles(texts, size)
    total = lambda x: np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)])[offsets])
    sums = total(hashes), total(mix(hashes ^ _ODD))
    coordinates = signatures(hashes, offsets, bands * rows).reshape(-1, bands, rows)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), coordinates.shape[:2]).copy()
    for r in range(rows):
        keys = mix(keys * _ODD + coordinates[:, :, r])
    return np.diff(offsets), sums, keys


def sign_documents(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """``id``, ``n_shingles``, ``sum_1`` and ``sum_2`` (equal for equal sets only) and ``keys``, one per band."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 2_000_000, 1_000):
                n, sums, keys = _signed(part.column("text"), size, bands, rows)
                ends = np.concatenate([[0], np.cumsum(np.where(n > 0, bands, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(n.astype(np.int64)), *(pa.array(s.view(np.int64)) for s in sums), pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64)))],
                    ["id", "n_shingles", "sum_1", "sum_2", "keys"],
                )

    long = T.LongType()
    return docs.mapInArrow(sign, T.StructType([docs.schema["id"], T.StructField("n_shingles", long), T.StructField("sum_1", long), T.StructField("sum_2", long), T.StructField("keys", T.ArrayType(long))]))


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """``id`` and ``shingles``, the hashes of a document's whole set."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 2_000_000):
                hashes, offsets = shingles(part.column("text"), size)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(hashes.view(np.int64)))], ["id", "shingles"])

    return docs.mapInArrow(sets, T.StructType([docs.schema["id"], T.StructField("shingles", T.ArrayType(T.LongType()))]))


def links_between(sets: list[np.ndarray], groups: np.ndarray, blocks: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Positions of sets in different groups that are similar enough; each link makes one group of two.

    ``blocks`` has one value, or two of which only pairs across are compared.
    Common shingles are counted through an index from shingle to sets, one set
    at a time.
    """
    lengths = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), lengths)
    shingle = np.unique(np.concatenate(sets), return_inverse=True)[1]
    order = np.argsort(shingle, kind="stable")
    starts = np.searchsorted(shingle[order], np.arange(shingle.max() + 2))
    holders, ends = owner[order], np.cumsum(lengths)
    across, groups, found = len(set(blocks)) > 1, groups.copy(), []
    for i in range(len(sets)):
        mine = shingle[ends[i] - lengths[i] : ends[i]]
        common = np.bincount(np.concatenate([holders[starts[s] : starts[s + 1]] for s in mine]), minlength=len(sets))
        near = (100 * common >= percent * (lengths[i] + lengths - common)) & (groups != groups[i])
        if across:
            near &= blocks != blocks[i]
        for j in np.flatnonzero(near):
            if groups[j] != groups[i]:
                found.append((i, int(j)))
                groups[groups == groups[j]] = groups[i]
    return found


def compare_in_blocks(nodes: DataFrame, docs: DataFrame, percent: int, size: int) -> DataFrame:
    """Links (``a``, ``b``) between groups of the same family; ``nodes`` has ``node``, ``group`` and ``family``.

    A family is dealt into blocks of bounded size and every pair of blocks is
    one task's work, so a large family takes more tasks, not larger ones.
    """
    texts = docs.join(sent_if_small(nodes.select(F.col("node").alias("id"))), "id", "left_semi")
    sets = nodes.join(shingle_sets(texts, size).dropDuplicates(["id"]), F.col("node") == F.col("id")).drop("id")
    sets = cut(sets)
    blocks = sets.groupBy("family").agg(F.ceil(F.sum(F.size("shingles")) / BLOCK).cast("int").alias("blocks"))
    dealt = sets.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("family", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "node", "group", "block", "shingles")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        groups = np.unique(rows["group"], return_inverse=True)[1]
        found = links_between([np.asarray(s) for s in rows["shingles"]], groups, rows["block"].to_numpy(), percent) if len(rows) > 1 else []
        ids = rows["node"].to_numpy()
        return pd.DataFrame({"a": ids[[i for i, _ in found]], "b": ids[[j for _, j in found]]})

    kind = nodes.schema["node"].dataType.simpleString()
    return cut(dealt.groupBy("family", "one", "two").applyInPandas(compare, f"a {kind}, b {kind}"))


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85, size: int = 5, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of ``size``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100.  ``component_id`` is the
    smallest id that links lead to, and that document is the one kept.  A text
    of fewer words is one shingle; texts without words (also null) are linked
    with nothing.  Rows that repeat an id are taken for the same
    document and keep their row each; rows without an id stay for themselves.
    """
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = cut(sign_documents(narrow, size, bands, rows))
    # Equal sets count as one, named by the smallest id.
    same_set = ["n_shingles", "sum_1", "sum_2"]
    usable = signed.where("n_shingles > 0 and id is not null")
    distinct = cut(usable.groupBy(same_set).agg(F.min(F.struct("id", "keys")).alias("x")).select(*same_set, "x.*"))
    members = distinct.select(F.explode("keys").alias("bucket"), F.col("id").alias("node"))

    def similar(pairs: DataFrame) -> DataFrame:
        pairs = cut(pairs)
        wanted = cut(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
        sets = cut(shingle_sets(narrow.join(sent_if_small(wanted), "id", "left_semi"), size).dropDuplicates(["id"]))
        side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"set_{name}"))
        both = F.size(F.array_intersect("set_a", "set_b"))
        return pairs.join(side("a"), "a").join(side("b"), "b").where(100 * both >= percent * (F.size("set_a") + F.size("set_b") - both)).select("a", "b")

    def compare_rest(nodes: DataFrame) -> DataFrame:
        return compare_in_blocks(cut(nodes), narrow, percent, size)

    groups = link_groups(members, similar, compare_rest).withColumnRenamed("node", "id")
    named = distinct.select(*same_set, "id").join(groups, "id", "left").select(*same_set, F.coalesce("group", "id").alias("component_id"))
    component = F.coalesce("component_id", "id")
    return signed.drop("keys").join(named, same_set, "left").select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))
