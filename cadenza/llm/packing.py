"""Packing documents into training sequences by the sum-of-squares rule.

Every document is a run of token ids and an end id.  Those that are longer
than a sequence are cut; the rest go where they leave the open sequences most
varied: of all gaps that are wide enough, and a new sequence, a piece takes
the one after which the squared numbers of open sequences per remaining gap
add up to the least.  Varied gaps are what later pieces fill exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.expressions import cut
from cadenza.llm.token_counts import byte_level_encoding
from cadenza.llm.words import slices


class OpenSequences:
    """Where each piece goes; holds only counts and the open sequences."""

    def __init__(self, size: int):
        self.size, self.started = size, 0
        self.open = np.zeros(size + 1, np.int64)  # by gap
        self.waiting: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """The sequence of a piece and its place there."""
        size, n = self.size, self.open
        gap = size
        if length < size:
            # Moving one sequence from gap g to g - length changes the sum by 2 (n[g - length] - n[g] + 1).
            change = 2 * (n[: size - length] - n[length:size] + 1)
            change[0] = 1 - 2 * n[length]  # a full sequence is no longer open
            change[n[length:size] == 0] = np.iinfo(np.int64).max
            best = int(np.argmin(change))
            if change[best] <= 2 * n[size - length] + 1:
                gap = best + length
        if gap == size:
            sequence = self.started
            self.started += 1
        else:
            sequence = self.waiting[gap].pop()
            n[gap] -= 1
        if gap > length:
            self.waiting[gap - length].append(sequence)
            n[gap - length] += 1
        return sequence, size - gap


#: Pieces of sequences that stay unfilled are packed once more, by tasks of about so many tokens.
TOKENS_PER_TASK = 1 << 25
#: Id, number, start, length and token ids of a piece.
Piece = tuple[object, int, int, int, bytes]


def _placed(pieces: Iterable[list[Piece]], size: int, first_id: int, last: bool) -> Iterator[list[tuple]]:
    """The pieces with their sequence and offset, as soon as that sequence is full.

    What is left unfilled comes at the end, without a place unless this is the
    ``last`` chance to fill it.
    """
    sequences, held = OpenSequences(size), defaultdict(list)
    for some in pieces:
        done = []
        for piece in sorted(some, key=lambda p: -p[3]):  # large pieces first leave fewer gaps
            sequence, offset = sequences.place(piece[3])
            held[sequence].append((*piece, first_id + sequence, offset))
            if offset + piece[3] == size:
                done += held.pop(sequence)
        if done:
            yield done
    left = [p if last else (*p[:5], None, None) for rows in held.values() for p in rows]
    if left:
        yield left


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of all documents with their token ids and their place in the sequences.

    Returns the id, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``sequence_id``
    and ``offset``.  Only documents longer than ``size`` are cut, into pieces of
    ``size`` ids of which the first may be shorter.  A null text counts as
    empty and is the end id alone; repeated rows are packed each, and an empty
    table gives no rows.

    Each task packs what it reads and holds only its unfilled sequences.  The
    few that are left at its end are packed again together with those of other
    tasks, so the number of sequences hardly depends on how ``docs`` is split.
    """
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    fields = [("piece", T.IntegerType()), ("start", T.LongType()), ("length", T.LongType()), ("ids", T.BinaryType()), ("sequence_id", T.LongType()), ("offset", T.LongType())]
    schema = T.StructType([narrow.schema["id"], *(T.StructField(n, t) for n, t in fields)])

    def as_batches(found: Iterator[list[tuple]], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
        kinds = [kind, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
        for rows in found:
            yield pa.RecordBatch.from_arrays([pa.array(values, k) for values, k in zip(zip(*rows), kinds)], schema.names)

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[list[Piece]]:
        encode = _encoding(tokenizer).encode_to_numpy
        for batch in batches:
            for part in slices(batch, "text", 16_000_000):
                pieces = []
                for key, text in zip(part.column("id").to_pylist(), part.column("text").to_pylist()):
                    ids = np.append(encode(text or "", allowed_special="all"), end_id).astype("<u4").tobytes()
                    n = len(ids) // 4
                    cuts = [0, *range(n % size or size, n + 1, size)]
                    pieces += [(key, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                yield pieces

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            yield from as_batches(_placed(encoded(chain([first], batches)), size, TaskContext.get().partitionId() << 40, False), first.schema.field("id").type)

    def pack_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            pieces = (list(zip(*(c.to_pylist() for c in batch.columns[:5]))) for batch in chain([first], batches))
            yield from as_batches(_placed(pieces, size, -(TaskContext.get().partitionId() + 1 << 40), True), first.schema.field("id").type)

    packed = cut(narrow.mapInArrow(pack, schema))
    left = packed.where("sequence_id is null")
    tasks = (left.agg(F.sum("length")).first()[0] or 0) // TOKENS_PER_TASK + 1
    again = left.repartition(tasks).sortWithinPartitions(F.desc("length")).mapInArrow(pack_again, schema)
    return packed.where("sequence_id is not null").unionByName(again).withColumnRenamed("id", id_col)


@cache
def _encoding(path: str):
    return byte_level_encoding(path)
