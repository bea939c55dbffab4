"""Language identification from averaged subword embeddings.

A text is the average of the embeddings of its byte n-grams, which share a
fixed number of hash buckets, and a linear softmax over that average names the
language.  Both layers are trained together by stochastic gradient descent on a
bounded sample.  Confidences are calibrated on texts held back from training,
which also set the level below which a prediction is marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.sampling import even_sample
from cadenza.llm.words import slices, text_bytes

UNKNOWN = "und"
# Letters in lower case; other ASCII characters are spaces.
_PLAIN = np.array([b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], np.uint8)


def subword_shares(texts: pa.Array, buckets: int, sizes: tuple[int, ...] = (2, 3, 4)) -> np.ndarray:
    """For each text, the share of its byte n-grams that falls into each bucket."""
    data, offsets = text_bytes(texts)
    data = _PLAIN[data]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
    data = data[keep].astype(np.uint32)
    n = len(offsets) - 1
    owner = np.repeat(np.arange(n), np.diff(offsets))
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    counts = np.zeros(n * buckets, np.float32)
    for size in sizes:
        gram = np.full(max(0, len(data) - size + 1), size, np.uint32)
        for k in range(size):
            gram = gram * np.uint32(0x01000193) ^ data[k : k + len(gram)]
        gram = (gram * np.uint32(0x9E3779B1)) >> np.uint32(7)
        whole = left[: len(gram)] >= size
        counts += np.bincount(owner[: len(gram)][whole] * buckets + gram[whole] % buckets, minlength=n * buckets)
    counts = counts.reshape(n, buckets)
    return counts / np.maximum(counts.sum(1, keepdims=True), 1)


@dataclass
class LanguageModel:
    languages: list[str]
    embeddings: np.ndarray  # buckets x width
    output: np.ndarray  # width x languages
    bias: np.ndarray
    sharpness: float = 1.0
    least_score: float = 0.0

    def logits(self, shares: np.ndarray) -> np.ndarray:
        return shares @ (self.embeddings @ self.output) + self.bias

    def probabilities(self, shares: np.ndarray) -> np.ndarray:
        return _softmax(self.logits(shares) * self.sharpness)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def train(shares: np.ndarray, labels: list[str], width: int = 16, epochs: int = 15, rate: float = 40.0, seed: int = 7) -> LanguageModel:
    """A model fitted on four fifths of the rows and calibrated on the rest."""
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(target))
    back = order[: len(order) // 5]
    fit = order[len(order) // 5 :]
    start = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    m = LanguageModel(languages, start(shares.shape[1], width), start(width, len(languages)), np.zeros(len(languages), np.float32))
    steps, done = epochs * -(-len(fit) // 32), 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(fit), -(-len(fit) // 32)):
            x = shares[rows]
            hidden = x @ m.embeddings
            error = _softmax(hidden @ m.output + m.bias)
            error[np.arange(len(rows)), target[rows]] -= 1
            error /= len(rows)
            step = np.float32(1 - done / steps)
            inner = error @ m.output.T
            m.output -= 0.5 * step * hidden.T @ error
            m.bias -= 0.05 * step * error.sum(0)
            m.embeddings -= rate * step * x.T @ inner
            done += 1
    if len(back):
        x, y = m.logits(shares[back]), target[back]
        loss = lambda s: -np.log(_softmax(x * s)[np.arange(len(y)), y] + 1e-9).mean()
        m.sharpness = float(min(np.geomspace(0.1, 10, 41), key=loss))
        p = _softmax(x * m.sharpness)
        order = np.argsort(-p.max(1))
        right = np.cumsum((p.argmax(1) == y)[order]) / np.arange(1, len(y) + 1)
        wrong = np.flatnonzero(right < 0.98)  # accepted are the surest predictions, as long as 98% of them are right
        m.least_score = float(p.max(1)[order[wrong[0]]]) if len(wrong) else 0.0
    return m


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample_rows: int = 4000, buckets: int = 4096) -> LanguageModel:
    """Learns from at most ``sample_rows`` whole texts, spread over the languages; rows without text or language are left out.

    Only n-gram shares of the sample reach the driver: 2 bytes per bucket and row.
    A model that found no row to learn from knows no language.
    """

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1_000_000, 256):
                found = subword_shares(part.column("text"), buckets).astype(np.float16)
                yield pa.RecordBatch.from_arrays([part.column("lang").cast(pa.string()), pa.array([x.tobytes() for x in found], pa.binary())], ["lang", "shares"])

    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null and text is not null")
    chosen = even_sample(known.select("id", "lang"), "lang", sample_rows).select("id").distinct()
    rows = known.join(F.broadcast(chosen), "id", "left_semi").select("lang", "text").mapInArrow(shares, "lang string, shares binary").toArrow()
    if not rows.num_rows:
        return LanguageModel([], np.zeros((buckets, 1), np.float32), np.zeros((1, 0), np.float32), np.zeros(0, np.float32))
    x = np.frombuffer(b"".join(rows["shares"].to_pylist()), np.float16).reshape(-1, buckets)
    order = np.lexsort((x[:, :64].sum(1), rows["lang"].to_pylist()))
    return train(x[order].astype(np.float32), [rows["lang"][int(i)].as_py() for i in order])


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``lang_pred``, its calibrated ``score`` and whether that is ``accepted``.

    A null text, or one without any letter, is ``und`` with score 0, and so is
    every text if the model knows no language.
    """
    if not model.languages:
        return docs.select(id_col, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    buckets = len(model.embeddings)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1_000_000, 256):
                p = model.probabilities(subword_shares(part.column("text"), buckets))
                names = pa.array([model.languages[i] for i in p.argmax(1)], pa.string())
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("lettered"), names, pa.array(p.max(1), pa.float64())], ["id", "lettered", "lang_pred", "score"])

    narrow = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("lettered"), F.col(text_col).alias("text"))
    schema = T.StructType([narrow.schema["id"], T.StructField("lettered", T.BooleanType()), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    score = F.when(F.col("lettered"), F.col("score")).otherwise(0.0)
    return narrow.mapInArrow(predict, schema).select(
        F.col("id").alias(id_col), F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"), score.alias("score"), (F.col("lettered") & (score >= model.least_score)).alias("accepted")
    )
