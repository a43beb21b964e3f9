"""Quality classifier: supervised subword embeddings.

Every word and every 3- and 4-character piece of it hashes to a learned vector;
a word is the mean of its vectors, a document the mean of its words, and a
softmax over the document vector gives the probability of good quality. The
vectors are trained by stochastic gradient descent in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.llm.common import batch_of, utf8

#: Words a task remembers the hashes or scores of; beyond it the memory starts anew.
REMEMBERED_WORDS = 400_000
#: Texts scored at a time.
SLICE = 500


def word_buckets(word: bytes, buckets: int) -> list[int]:
    """The buckets of a word: one for itself, one for each 3- and 4-byte piece between its bounds."""
    marked = b"<" + word + b">"
    pieces = [marked[i : i + n] for n in (3, 4) for i in range(len(marked) - n + 1)]
    return [crc32(x) % buckets for x in (marked, *pieces)]


@dataclass(frozen=True)
class QualityModel:
    """A trained model, folded for scoring.

    Averaging is linear, so the softmax's log-odds of a document is the mean
    over its words of ``log_odds`` (one figure a bucket) plus ``bias``.
    """

    log_odds: np.ndarray
    bias: float

    def score_texts(self, texts: list[bytes], known: dict[bytes, float]) -> np.ndarray:
        """Probability of label 1 for each text; ``known`` remembers word scores between calls."""
        table, out = self.log_odds, np.empty(len(texts))
        for i, text in enumerate(texts):
            words = text.split()
            if new := [w for w in set(words) if w not in known]:
                each = [word_buckets(w, len(table)) for w in new]
                sizes = np.fromiter(map(len, each), np.int64, len(each))
                sums = np.add.reduceat(table[np.fromiter(chain.from_iterable(each), np.int64, sizes.sum())], np.cumsum(sizes) - sizes, dtype=float)
                known.update(zip(new, (sums / sizes).tolist(), strict=True))
            out[i] = sum(map(known.__getitem__, words)) / max(1, len(words))
            if len(known) > REMEMBERED_WORDS:
                known.clear()
        return 1 / (1 + np.exp(-np.clip(out + self.bias, -30, 30)))


def _features(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """(label, idx, weight): the buckets of each text with their share in its mean."""
    known: dict[bytes, np.ndarray] = {}
    for batch in batches:
        idx, weight = [], []
        for text in utf8(batch.column("text")):
            words = text.split()
            for w in {w for w in words if w not in known}:
                known[w] = np.array(word_buckets(w, buckets), dtype=np.int32)
            each = [known[w] for w in words]
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            if each:
                sizes = np.array([len(x) for x in each])
                ids, inverse = np.unique(np.concatenate(each), return_inverse=True)
                share = np.bincount(inverse, np.repeat(1 / (sizes * len(words)), sizes))
            else:
                ids, share = np.zeros(0, np.int32), np.zeros(0)
            idx.append(ids.astype(np.int32))
            weight.append(share.astype(np.float32))
        yield batch_of(("label", "idx", "weight"), (
            batch.column("label").cast(pa.int32()), pa.array(idx, pa.list_(pa.int32())), pa.array(weight, pa.list_(pa.float32())),
        ))


def train(rows: list[tuple[int, np.ndarray, np.ndarray]], buckets: int, dim: int, epochs: int, rate: float, seed: int) -> QualityModel:
    """Stochastic gradient descent on the softmax loss, one document a step, classes weighted alike."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dim, 1 / dim, (buckets, dim))
    out, bias = rng.normal(0, 0.1, (dim, 2)), np.zeros(2)
    counts = np.bincount([y for y, _, _ in rows], minlength=2)
    if not counts.all():  # one class only: nothing to tell apart
        return QualityModel(np.zeros(buckets, np.float32), 4.0 if counts[1] >= counts[0] else -4.0)
    balance = len(rows) / (2 * counts)
    steps, total = 0, epochs * len(rows)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            label, idx, weight = rows[i]
            step = rate * (1 - steps / total)
            steps += 1
            hidden = weight @ vectors[idx]
            z = hidden @ out + bias
            p = np.exp(z - z.max())
            p /= p.sum()
            p[label] -= 1
            p *= balance[label]
            back = out @ p
            out -= step * np.outer(hidden, p)
            bias -= 0.1 * step * p
            vectors[idx] -= step * len(idx) ** 0.5 * np.outer(weight, back)
    return QualityModel((vectors @ (out[:, 1] - out[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = 3000, buckets: int = 1 << 17, dim: int = 8,
    epochs: int = 8, rate: float = 0.5, seed: int = 7,
) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality 0 or 1) and the texts of ``docs`` (doc_id, text).

    Trains on at most ``max_rows`` labelled rows, those with the smallest hash
    of their id: a documented bound, since more rows hardly change the model.
    Rows without an id or a label of 0 or 1 are left out. Without any rows the
    model gives every text a high score, so that nothing is rejected untold.
    """
    chosen = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .groupBy("doc_id").agg(F.max("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(max_rows)
    )
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # max_rows rows of two numbers
    rows = found.select("label", "text").mapInArrow(partial(_features, buckets=buckets), "label int, idx array<int>, weight array<float>")
    table = rows.toArrow()
    got = [(y, np.asarray(i, dtype=np.int64), np.asarray(w, dtype=np.float64)) for y, i, w in zip(
        table["label"].to_pylist(), (x.values.to_numpy() for x in table["idx"]), (x.values.to_numpy() for x in table["weight"]), strict=True)]
    got.sort(key=lambda r: (r[0], len(r[1]), r[1].sum(), r[2].sum()))  # the same order however Spark dealt them
    return train(got, buckets, dim, epochs, rate, seed)


def _score(batches: Iterator[pa.RecordBatch], model: QualityModel, to: str) -> Iterator[pa.RecordBatch]:
    known: dict[bytes, float] = {}
    for whole in batches:
        for i in range(0, whole.num_rows, SLICE):  # copies of few texts at a time
            batch = whole.slice(i, SLICE)
            scores = model.score_texts(utf8(batch.column("text")), known)
            yield batch_of((*batch.schema.names, to), (*batch.columns, pa.array(scores, pa.float64())))


def score_quality(docs: DataFrame, model: QualityModel, to: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality in column ``to``, replacing one of that name.

    Only ``text`` is looked at. Null and empty texts get the model's bias alone.
    """
    docs = docs.drop(to)
    schema = docs.limit(0).withColumn(to, F.lit(0.0)).schema
    return docs.mapInArrow(partial(_score, model=model, to=to), schema)
