"""Exact token counts of every prefix of a text, by dynamic programming.

Cutting a text to a token budget, or asking how many tokens its first n
characters take, normally means encoding again for each question.  Here each
text gets one table with the exact count at every prefix, which answers all of
them by a look-up.

The table rests on a property of byte-pair encoding: the tokens of a prefix
are the tokens of a shorter prefix followed by one last token, and that last
token is the only one that the vocabulary's merges allow next to the token
before it.  So the count at a prefix is the count at the shorter one plus one.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.merge_table import Kept, MergeTable
from cadenza.llm.words import slices

# How byte-level vocabularies split a text before merging; merges never cross these pieces.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: itself, or the next one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def byte_level_vocabulary(path: str) -> tuple[dict[str, int], dict[str, int]]:
    """Ids of the entries of a byte-level BPE file, which follow the order of its merges, and of its special strings."""
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    special = {t["content"]: t["id"] for t in parts.get("added_tokens", [])}
    return {text: i for text, i in parts["model"]["vocab"].items() if text not in special}, special


def byte_level_encoding(path: str):
    """A fast encoder that gives the ids of ``tokenizers`` for the same byte-level BPE file."""
    import tiktoken

    vocabulary, special = byte_level_vocabulary(path)
    letters = {c: b for b, c in enumerate(byte_alphabet())}
    ranks = {bytes(letters[c] for c in text): i for text, i in vocabulary.items()}
    return tiktoken.Encoding("byte level", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)


class PrefixCounter:
    """Token counts at every prefix, equal to those of ``tokenizers`` for the same byte-level BPE file."""

    def __init__(self, path: str, most: int = 400_000):
        vocabulary, special = byte_level_vocabulary(path)
        self.table = MergeTable(vocabulary, {i: i for i in vocabulary.values()})
        self.alphabet = dict(enumerate(byte_alphabet()))
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.split = regex.compile(PIECES).findall
        self.gaps = regex.compile(r"\s{2,}(?=\S)")
        self.pieces = Kept(self._piece, most)  # counts as int32 bytes
        self.totals = Kept(lambda piece: self._byte_prefixes(piece.encode())[-1], 2 * most)

    def _byte_prefixes(self, raw: bytes) -> list[int]:
        """Counts at the prefixes of the bytes of one piece."""
        length, counts = self.table.length, [0]
        for end, token in enumerate(self.table.last_tokens(raw.decode("latin-1").translate(self.alphabet)), 1):
            counts.append(counts[end - length[token]] + 1)
        return counts

    def _piece(self, piece: str) -> bytes:
        """Counts at the prefixes of one piece, the empty one left out."""
        raw = piece.encode()
        counts = self._byte_prefixes(raw)
        if piece in ("'re", "'ve", "'ll"):  # a prefix of these splits after the apostrophe
            counts[2] = 2
        found = np.array(counts[1:], np.int32)
        if len(raw) > len(piece):  # where a character ends
            following = np.frombuffer(raw[1:] + b" ", np.uint8)
            found = found[(following & 0xC0) != 0x80]
        return found.tobytes()

    def _ordinary(self, text: str) -> np.ndarray:
        pieces = self.split(text)
        if not pieces:
            return np.zeros(1, np.int32)
        inside = np.frombuffer(b"".join(map(self.pieces.__getitem__, pieces)), np.int32)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        totals = inside[np.cumsum(lengths) - 1]
        counts = np.zeros(len(text) + 1, np.int32)
        counts[1:] = inside + np.repeat(np.cumsum(totals) - totals, lengths)
        for gap in self.gaps.finditer(text):  # at the end of a text, white space is one piece
            counts[gap.end()] = counts[gap.start()] + np.frombuffer(self.pieces[gap[0]], np.int32)[-1]
        return counts

    def counts(self, text: str) -> np.ndarray:
        """Entry n is the number of tokens of the first n characters."""
        if not self.special or not (found := list(self.special.finditer(text))):
            return self._ordinary(text)
        table, start = np.zeros(len(text) + 1, np.int32), 0
        for m in found:  # as long as it isn't complete, a special string is ordinary text
            table[start : m.end()] = table[start] + self._ordinary(text[start : m.end() - 1])
            table[m.end()] = table[m.start()] + 1
            start = m.end()
        table[start:] = table[start] + self._ordinary(text[start:])
        return table

    def total(self, text: str) -> int:
        """The last entry of ``counts``, which needs no table of the whole text."""
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.totals.__getitem__, self.split(part))) for part in parts)


def prefix_token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes`` of UTF-8 and ``prefix_tokens``, the count at each prefix from the empty one.

    ``tokenizer`` is the path of a byte-level BPE file, readable on every
    executor.  A null text counts as empty; repeated rows each give a row;
    other columns of ``docs`` are left out, and an empty table gives no rows.
    """

    def tables(counter: PrefixCounter, texts: list[str]) -> pa.Array:
        found = [counter.counts(t) for t in texts]
        starts = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(starts), pa.array(np.concatenate(found)))

    return _counted(docs, tokenizer, id_col, text_col, tables, T.StructField("prefix_tokens", T.ArrayType(T.IntegerType())))


def token_totals(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Like ``prefix_token_counts``, but with the count of the whole text only, as ``n_tokens``."""

    def totals(counter: PrefixCounter, texts: list[str]) -> pa.Array:
        return pa.array(map(counter.total, texts), pa.int64())

    return _counted(docs, tokenizer, id_col, text_col, totals, T.StructField("n_tokens", T.LongType()))


def _counted(docs: DataFrame, tokenizer: str, id_col: str, text_col: str, count: Callable[[PrefixCounter, list[str]], pa.Array], field: T.StructField) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [t or "" for t in part.column("text").to_pylist()]
                sizes = pa.array([len(t.encode()) for t in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("id"), sizes, count(counter, texts)], ["id", "n_bytes", field.name])

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(run, T.StructType([narrow.schema["id"], T.StructField("n_bytes", T.LongType()), field])).withColumnRenamed("id", id_col)


@cache
def _counter(path: str) -> PrefixCounter:
    """One counter per file and Python worker, so that pieces stay known from task to task."""
    return PrefixCounter(path)


def tokens_of_prefix(prefix_tokens: Column, n_chars: Column | int) -> Column:
    """Tokens of the first ``n_chars`` characters."""
    return F.get(prefix_tokens, n_chars)


def longest_prefix(prefix_tokens: Column, budget: int) -> Column:
    """Characters of the longest prefix that takes at most ``budget`` tokens."""
    fits = F.transform(prefix_tokens, lambda n, i: F.when(n <= budget, i))
    return F.array_max(fits)
