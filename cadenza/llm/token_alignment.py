"""Which tokens of two tokenizers stand for the same piece of text.

Each tokenizer gives a matrix with a row per token and a column per byte of
the text, 1 where the token holds the byte.  The product of one with the
other's transpose holds, for each pair of tokens, the bytes they share: the
overlap links.  Where tokens of both end at the same byte, nothing links what
lies before with what follows, so the text falls into groups.  The product of
the matrices of tokens and groups links all tokens of a group.

All matrices are sparse and kept by row (CSR).  Products go row by row, after
Gustavson: a row of the result adds up those rows of the second matrix that
the row of the first one names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.expressions import cut
from cadenza.llm.sentence_pieces import load_model, piece_bytes
from cadenza.llm.token_counts import byte_level_encoding
from cadenza.llm.words import slices

#: Pairs of ids that are sent to all executors with their counts, at most; rarer ones are joined by a shuffle.
COMMON_PAIRS = 1_000_000


@dataclass
class Csr:
    """A sparse matrix by row: entries ``starts[i]`` to ``starts[i + 1]`` are those of row i, by ascending column."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple[int, int]) -> Csr:
        """The matrix of these entries; those at the same place are added up."""
        places = rows * shape[1] + columns
        if (places[1:] < places[:-1]).any():
            order = np.argsort(places, kind="stable")
            places, values = places[order], values[order]
        new = np.ones(len(places), bool)
        new[1:] = places[1:] != places[:-1]
        first = np.flatnonzero(new)
        rows, columns = np.divmod(places[first], shape[1])
        return cls(np.cumsum(np.bincount(rows + 1, minlength=shape[0] + 1)), columns, np.add.reduceat(values, first) if len(first) else values, shape[1])

    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> Csr:
        return Csr.of(self.columns, self.rows(), self.values, (self.width, len(self.starts) - 1))

    def __matmul__(self, other: Csr) -> Csr:
        lengths = np.diff(other.starts)[self.columns]
        ends = np.cumsum(lengths)
        named = np.repeat(other.starts[self.columns] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
        values = np.repeat(self.values, lengths) * other.values[named]
        return Csr.of(np.repeat(self.rows(), lengths), other.columns[named], values, (len(self.starts) - 1, other.width))


def token_bytes(lengths: np.ndarray) -> Csr:
    """The matrix of consecutive tokens with so many bytes each."""
    starts = np.concatenate([[0], np.cumsum(lengths)])
    return Csr(starts, np.arange(starts[-1]), np.ones(starts[-1], np.int64), int(starts[-1]))


def groups_of(overlaps: Csr) -> tuple[np.ndarray, np.ndarray]:
    """The group of each row and each column of a matrix of overlap links."""
    first, last = overlaps.columns[overlaps.starts[:-1]], overlaps.columns[overlaps.starts[1:] - 1]
    begins = np.ones(len(first), bool)
    begins[1:] = first[1:] > last[:-1]
    a = np.cumsum(begins) - 1
    b = np.zeros(overlaps.width, np.int64)
    b[overlaps.columns] = a[overlaps.rows()]
    return a, b


class _Aligner:
    """Aligns batches of texts for two vocabulary files."""

    def __init__(self, byte_level: str, pieces: str):
        encoding = byte_level_encoding(byte_level)
        self.encode_a = encoding.encode_ordinary
        self.model = load_model(pieces)
        by_id = {encoding.encode_single_token(token): token for token in encoding.token_byte_values()}
        self.bytes_a = pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.large_binary())
        self.bytes_b = piece_bytes(pieces)[: self.model.get_piece_size()]
        self.size = max(len(self.bytes_a), len(self.bytes_b))
        #: Each id in decimals with what may follow it.
        self.written = pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(self.size)], pa.large_string())

    def __call__(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """The columns of ``align_tokens`` behind the id."""
        a, b = [self.encode_a(f" {t}") if t else [] for t in texts], self.model.encode([t or "" for t in texts], num_threads=1)
        spaced = pa.array([f" {t}".encode() if t else b"" for t in texts], pa.large_binary())
        same = pc.and_(pc.equal(_joined(self.bytes_a, a), spaced), pc.equal(_joined(self.bytes_b, b), spaced)).to_pylist()
        a, b = ([ids if s else [] for ids, s in zip(lists, same)] for lists in (a, b))
        n_a, n_b = (np.fromiter(map(len, lists), np.int64, len(lists)) for lists in (a, b))
        a, b = _flat(a), _flat(b)
        doc_a, doc_b = (np.repeat(np.arange(len(texts)), n) for n in (n_a, n_b))
        lengths = lambda table, ids: pc.binary_length(table.take(pa.array(ids))).to_numpy(zero_copy_only=False)
        overlaps = token_bytes(lengths(self.bytes_a, a)) @ token_bytes(lengths(self.bytes_b, b)).transposed()
        group_a, group_b = groups_of(overlaps)
        n = int(group_a[-1]) + 1 if len(a) else 0
        # A row per id and text, so that the product has the links of each pair of ids.
        rows, row_a = np.unique(doc_a * self.size + a, return_inverse=True)
        ones = np.ones(max(len(a), len(b)), np.int64)
        links = Csr.of(row_a, group_a, ones[: len(a)], (len(rows), n)) @ Csr.of(group_b, b, ones[: len(b)], (n, self.size))
        doc, id_a = np.divmod(rows, self.size)
        owner = doc[links.rows()]
        ends = np.searchsorted(owner, np.arange(len(texts) + 1))
        per_text = lambda entries, values: np.bincount(entries, values, len(texts)).astype(np.int64)
        of = lambda values: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
        return {
            "n_a": pa.array(n_a),
            "n_b": pa.array(n_b),
            "n_groups": pa.array(np.bincount(doc_a[np.flatnonzero(np.diff(group_a, prepend=-1))], minlength=len(texts))),
            "n_links": pa.array(per_text(owner, links.values)),
            "groups": self._write(a, b, group_a, group_b, doc_b, n_a + n_b),
            "pairs": of((id_a[links.rows()] << 32) + links.columns),
            "pair_links": of(links.values),
        }

    def _write(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, doc_b: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Each text's groups as ``a1,a2|b1;a3|b2``."""
        last = lambda of: np.diff(of, append=-1) != 0
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a + self.size * last(group_a)
        order[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = b + self.size * (2 * last(group_b) + last(doc_b))
        ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]))
        return pc.binary_join(pa.LargeListArray.from_arrays(ends, self.written.take(pa.array(order))), pa.scalar("", pa.large_string())).cast(pa.string())


def _flat(lists: list[list[int]]) -> np.ndarray:
    return np.concatenate([np.array(x, np.int64) for x in lists]) if lists else np.zeros(0, np.int64)


def _joined(table: pa.Array, lists: list[list[int]]) -> pa.Array:
    """The bytes that each list of ids stands for."""
    ends = np.cumsum([0, *map(len, lists)])
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(ends), table.take(pa.array(_flat(lists)))), pa.scalar(b"", pa.large_binary()))


@cache
def _aligner(byte_level: str, pieces: str) -> _Aligner:
    """One aligner per pair of files and Python worker."""
    return _Aligner(byte_level, pieces)


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The tokens of each text in a byte-level vocabulary (A) and a SentencePiece one (B), and how they belong together.

    Texts get a space in front, as the second tokenizer adds one.  Returns the
    id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of
    tokens in one group), ``groups`` (the ids of each group in order, as
    ``a1,a2|b1;a3|b2``), ``pairs`` (distinct linked ids, the A id in the upper
    and the B id in the lower 32 bits) and ``pair_links`` (their links).

    Texts that are null or empty, or that one of the vocabularies can't give
    back byte for byte, have no tokens.  Repeated rows each give a row; other
    columns are left out.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligned = _aligner(byte_level, pieces)
        for batch in batches:
            for part in slices(batch, "text", 1_000_000):
                found = aligned(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("id"), *found.values()], ["id", *found])

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    long, longs = T.LongType(), T.ArrayType(T.LongType())
    fields = {"n_a": long, "n_b": long, "n_groups": long, "n_links": long, "groups": T.StringType(), "pairs": longs, "pair_links": longs}
    schema = T.StructType([narrow.schema["id"], *(T.StructField(n, t) for n, t in fields.items())])
    return narrow.mapInArrow(align, schema).withColumnRenamed("id", id_col)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, ``docs`` (the texts that hold it linked) and ``best``, whether no pair of its A id has more."""
    counts = cut(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs")))
    token = F.shiftright("pair", 32)
    most = counts.groupBy(token.alias("token")).agg(F.max("docs").alias("most"))
    return counts.join(most, token == F.col("token")).select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def add_link_counts(aligned: DataFrame, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """``aligned`` with ``n_best``, its links between an A id and the B id it is most often linked with, and ``count_sum``.

    A link counts as many texts as hold its pair of ids; ``count_sum`` adds
    that up over the links of a row.  Pairs that many texts hold would gather
    in single tasks of a join, so their counts are sent to all executors; the
    others are too rare for that.
    """
    aligned = cut(aligned.withColumn("_row", F.monotonically_increasing_id()))
    counts = cut(pair_counts(aligned))
    sizes = counts.groupBy(F.floor(F.log2("docs")).alias("size")).count().orderBy(F.desc("size")).collect()
    least, held = 1 << 62, 0
    for size, n in sizes:
        held += n
        if held > common_pairs:
            break
        least = 1 << size
    links = aligned.select("_row", F.explode(F.arrays_zip("pairs", "pair_links")).alias("l")).select("_row", F.col("l.pairs").alias("pair"), F.col("l.pair_links").alias("links"))
    common = F.broadcast(counts.where(F.col("docs") >= least))
    rated = links.join(common, "pair")
    if held > common_pairs:
        rare = links.join(common.select("pair"), "pair", "left_anti").join(counts.where(F.col("docs") < least), "pair")
        rated = rated.unionByName(rare)
    sums = rated.groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("docs")).alias("count_sum"))
    filled = {name: F.coalesce(name, F.lit(0)).cast("long") for name in ("n_best", "count_sum")}
    return aligned.join(sums, "_row", "left").drop("_row").withColumns(filled)
