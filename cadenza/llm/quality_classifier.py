"""A text quality classifier: linear support vectors on naive-Bayes-scaled n-grams.

Indicators of n-grams are scaled by the log ratio of their counts in good and
bad texts, and a linear hinge-loss model is fitted on them by dual coordinate
descent.  The n-grams run over word forms rather than words: letter case, the
signs a word ends with, and how long ago the same word came before.  That shows
junk in any language, also in texts whose words were never seen.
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
from cadenza.llm.words import hash_spans, mix, slices, text_bytes, word_spans

_BYTES = np.arange(256)
_IS_LOWER = ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_IS_UPPER = (_BYTES >= 65) & (_BYTES <= 90)


def word_forms(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """A code for each word's letter case, last sign, rough length and distance to its last occurrence in the text."""
    count = lambda table: np.concatenate([[0], np.cumsum(table[data])])
    lower, upper = count(_IS_LOWER), count(_IS_UPPER)
    n_lower, n_upper = lower[ends] - lower[starts], upper[ends] - upper[starts]
    case = (n_lower > 0) + 2 * (n_upper > 0) + 4 * (n_upper > 1)
    last = data[ends - 1].astype(np.int64)
    last = np.where(_IS_LOWER[last] | _IS_UPPER[last], 0, last)
    hashes = hash_spans(data, starts, ends)
    order = np.lexsort((np.arange(len(starts)), hashes, owner))
    again = np.zeros(len(starts), np.int64)
    same = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    again[order[1:]] = np.where(same, np.minimum(order[1:] - order[:-1], 31), 0)
    # Frequent words come again soon in any prose, so only near repeats, and longer words, tell.
    again[(ends - starts <= 3) & (again > 2)] = 0
    return case + 8 * last + 2048 * again + 65536 * np.minimum((ends - starts) // 8, 7)


def form_indicators(texts: pa.Array, buckets: int) -> np.ndarray:
    """For each text, which buckets its n-grams of one to three word forms fall into."""
    data, offsets = text_bytes(texts)
    starts, ends = word_spans(data, offsets)
    first = np.searchsorted(starts, offsets)
    n = np.diff(first)
    owner = np.repeat(np.arange(len(n)), n)
    found = np.zeros((len(n), buckets), bool)
    if len(starts):
        forms = mix(word_forms(data, starts, ends, owner).astype(np.uint64))
        gram, left = np.zeros(len(forms), np.uint64), np.repeat(first[1:], n) - np.arange(len(forms))
        for k in range(3):
            gram[: len(gram) - k] = mix(gram[: len(gram) - k] + forms[k:])
            whole = left > k
            found[owner[whole], (gram[whole] % np.uint64(buckets)).astype(np.int64)] = True
    return found


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, found: np.ndarray) -> np.ndarray:
        return found.astype(np.float32) @ self.weights.astype(np.float32) / np.sqrt(np.maximum(found.sum(1), 1)) + self.bias

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))

    def scores(self, found: np.ndarray) -> np.ndarray:
        return self.probability(self.margins(found))


def _descend(rows: list[np.ndarray], values: np.ndarray, y: np.ndarray, size: int, cost: float, epochs: int, rng) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the squared hinge loss; each row has the value ``values[i] * scale`` at its buckets."""
    w, bias, alpha = np.zeros(size), 0.0, np.zeros(len(rows))
    norm = np.array([(values[r] ** 2).sum() / max(len(r), 1) + 1 for r in rows])
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            r, scale = rows[i], 1 / np.sqrt(max(len(rows[i]), 1))
            gradient = y[i] * (w[r] @ values[r] * scale + bias) - 1 + alpha[i] / (2 * cost)
            new = max(0.0, alpha[i] - gradient / (norm[i] + 1 / (2 * cost)))
            change = (new - alpha[i]) * y[i]
            w[r] += change * scale * values[r]
            bias += change
            alpha[i] = new
    return w, bias


def train(found: np.ndarray, labels: np.ndarray, cost: float = 1.0, epochs: int = 15, share_good: float = 0.5, seed: int = 7) -> QualityModel:
    """A model fitted on four fifths of the rows, its margins turned into probabilities on the rest."""
    rng = np.random.default_rng(seed)
    y = np.where(labels > 0, 1, -1)
    order = rng.permutation(len(y))
    back, fit = order[: len(order) // 5], order[len(order) // 5 :]
    good, bad = found[fit][y[fit] > 0].sum(0) + 1.0, found[fit][y[fit] < 0].sum(0) + 1.0
    ratio = np.log(good / good.sum()) - np.log(bad / bad.sum())
    w, bias = _descend([np.flatnonzero(found[i]) for i in fit], ratio, y[fit], found.shape[1], cost, epochs, rng)
    model = QualityModel(w * ratio, bias)
    m, t = model.margins(found[back]), (y[back] > 0).astype(float)
    # The sample is even over the labels; weights restore their true shares.
    weight = np.where(t > 0, share_good / max(t.mean(), 1e-6), (1 - share_good) / max(1 - t.mean(), 1e-6)) if len(t) else t
    for _ in range(60 if len(t) else 0):
        p = model.probability(m)
        error = weight * (p - t)
        curve = weight * p * (1 - p) + 1e-4
        hessian = np.array([[(curve * m * m).sum() + 1, (curve * m).sum()], [(curve * m).sum(), curve.sum() + 1e-3]])
        step = np.linalg.solve(hessian, [(error * m).sum() + (model.slope - 1), error.sum()])
        model.slope, model.shift = model.slope - 0.5 * step[0], model.shift - 0.5 * step[1]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample_rows: int = 6000, buckets: int = 16384) -> QualityModel:
    """Learns from at most ``sample_rows`` labelled whole texts, as even over both labels as they allow.

    Labels that are null, or of rows without a text, are left out.  Only
    indicators of the sample reach the driver: one bit per bucket and row.
    Where only one label is known, all texts get it as their score; without any
    label, or with empty tables, the score is 0.5.
    """

    def indicators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 2_000_000, 512):
                found = np.packbits(form_indicators(part.column("text"), buckets), axis=1)
                yield pa.RecordBatch.from_arrays([part.column("id").cast(pa.string()), part.column("label"), pa.array([x.tobytes() for x in found], pa.binary())], ["id", "label", "found"])

    known = labels.select(F.col(id_col).alias("id"), (F.col(label_col) > 0).cast("int").alias("label")).where("id is not null and label is not null").dropDuplicates(["id"])
    share = known.agg(F.avg("label")).first()[0]
    chosen = even_sample(known, "label", sample_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    rows = texts.join(F.broadcast(chosen), "id").select("id", "label", "text").mapInArrow(indicators, "id string, label int, found binary").toArrow().sort_by("id")
    y = rows["label"].to_numpy()
    if not 0 < y.sum() < len(y):
        return QualityModel(np.zeros(buckets), 0.0, shift=60.0 * (y.mean() - 0.5) if len(y) else 0.0)
    found = np.unpackbits(np.frombuffer(b"".join(rows["found"].to_pylist()), np.uint8).reshape(len(y), -1), axis=1).astype(bool)
    return train(found, y, share_good=share)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``score``, the probability that it is good.  A null text counts as empty."""
    buckets = len(model.weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 2_000_000, 512):
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(model.scores(form_indicators(part.column("text"), buckets)), pa.float64())], ["id", "score"])

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([narrow.schema["id"], T.StructField("score", T.DoubleType())])
    return narrow.mapInArrow(score, schema).withColumnRenamed("id", id_col)
