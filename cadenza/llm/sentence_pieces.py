"""SentencePiece encoding and decoding with BPE models that fall back to bytes.

Encoding by merges repeats its search for the next merge until none is left.
Here one pass over a word fills a table with the last token of each prefix,
which is unique, and the ids are then read off the table from its end.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.merge_table import Kept, MergeTable
from cadenza.llm.words import slices

#: Stands for a space in pieces.
MARK = "▁"
#: Unlike Python's own handler, one replacement character per byte that belongs to no character.
codecs.register_error("replace_each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceEncoder:
    """Ids of texts for one model file; remembers at most ``most`` words."""

    def __init__(self, path: str, most: int = 300_000):
        model = load_model(path)
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)
        pieces = {model.id_to_piece(i): i for i in range(model.get_piece_size()) if not special(i)}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.table = MergeTable(pieces, {i: -model.get_score(i) for i in pieces.values()})
        #: Whether merges never cross the beginning of a word.
        self.by_word = not any(re.search(f"[^{MARK}]{MARK}", text) for text in pieces)
        #: Ids of words by their text behind the first mark.
        self.words = Kept(lambda rest: self.encode_word(MARK + rest), most)

    def encode_word(self, word: str) -> bytes:
        """Ids of a text that is encoded alone, as 32-bit integers."""
        last, length = self.table.last_tokens(word), self.table.length
        ids, end = array("i"), len(word) - 1
        while end >= 0:
            token = last[end]
            if token is None:
                ids.extend(self.bytes[b] for b in reversed(word[end].encode()))
                end -= 1
            else:
                ids.append(token)
                end -= length[token]
        ids.reverse()
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as 32-bit integers."""
        if not text:
            return b""
        if not self.by_word:
            return self.encode_word(MARK + text.replace(" ", MARK))
        if MARK in text or "  " in text or text[0] == " ":
            marked = MARK + text.replace(" ", MARK)
            return b"".join(self.words[w[1:]] for w in re.findall(f"{MARK}+[^{MARK}]*", marked))
        return b"".join(map(self.words.__getitem__, text.split(" ")))


def load_model(path: str):
    """The library's processor for a model file.  Raises ``ValueError`` unless the model only marks spaces and falls back to bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    if model.encode(" Ａ  b ", out_type=str)[0][:1] != MARK or model.decode(model.encode(" Ａ  b ")) != " Ａ  b " or not model.is_byte(model.piece_to_id("<0x00>")):
        raise ValueError(f"{path} normalizes texts or has no tokens for single bytes")
    return model


@cache
def _encoder(path: str) -> PieceEncoder:
    """One encoder per file and Python worker, so that words stay known from task to task."""
    return PieceEncoder(path)


def encode_texts(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id and ``ids``, the tokens of the whole text without begin or end.

    ``model`` is the path of a BPE model file that every executor can read.
    Null and empty texts have no tokens, long texts are encoded whole; repeated
    rows each give a row, an empty table gives none, and other columns are left
    out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            for part in slices(batch, "text"):
                found = [encoder.encode(t or "") for t in part.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, found)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("id"), ids], ["id", "ids"])

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(encode, T.StructType([narrow.schema["id"], T.StructField("ids", T.ArrayType(T.IntegerType()))])).withColumnRenamed("id", id_col)


@cache
def piece_bytes(path: str) -> pa.Array:
    """What each id stands for inside a text, then the same for the beginning of a text, where one space isn't written."""
    model = load_model(path)

    def written(i: int) -> bytes:
        if model.is_byte(i):
            return bytes([int(model.id_to_piece(i)[3:5], 16)])
        if model.is_unknown(i):
            return " ⁇ ".encode()
        return b"" if model.is_control(i) else model.id_to_piece(i).replace(MARK, " ").encode()

    inside = [written(i) for i in range(model.get_piece_size())]
    first = [b[1:] if model.id_to_piece(i)[:1] == MARK else b for i, b in enumerate(inside)]
    return pa.array(inside + first, pa.large_binary())


def decode_ids(tokens: DataFrame, model: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``tokens`` with the text that the ids of each row stand for; null ids give an empty text.

    Bytes that belong to no character become U+FFFD each.  An id beyond the
    vocabulary is an error.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_bytes(model)
        sizes = pc.binary_length(pieces).to_numpy(zero_copy_only=False)
        for batch in batches:
            lists = batch.column(ids_col).fill_null([])
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
            ids = lists.flatten().to_numpy(zero_copy_only=False).copy()
            written = np.append(np.flatnonzero(sizes[ids]), len(ids))  # all but begin, end and the like
            first = written[np.searchsorted(written, ends[:-1])]
            ids[first[first < ends[1:]]] += len(pieces) // 2
            found = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pieces.take(pa.array(ids))), pa.scalar(b"", pa.large_binary()))
            try:
                texts = found.cast(pa.large_string()).cast(pa.string())
            except pa.ArrowInvalid:
                texts = pa.array([b.decode("utf-8", "replace_each_byte") for b in found.to_pylist()])
            columns = {**dict(zip(batch.schema.names, batch.columns)), text_col: texts}
            yield pa.RecordBatch.from_arrays([columns[f.name] for f in schema], [f.name for f in schema])

    schema = T.StructType([f for f in tokens.schema if f.name != text_col] + [T.StructField(text_col, T.StringType())])
    return tokens.mapInArrow(decode, schema)
