"""Toxicity of a text, by a factorization machine over hashed terms.

A term is a word, or a piece of one from anywhere in it, hashed to a fixed number of buckets. Beside a weight for
each term the machine learns a short vector for each, and the products of two vectors weigh
the two terms' meeting in one text, which single weights cannot express.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm.tables import lowest_hashed
from feedgate.llm.text import SLICE_BYTES, piece_hashes, text_batches, words_of

PIECES = (4, 6, 9)          # bytes; two and three characters of scripts that set no spaces
BREAKS = re.compile(r"[\W_]+")


def hashed_terms(texts: list[str | None], buckets: int, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every term of every text, or of those in ``wanted`` buckets."""
    w = words_of([BREAKS.sub(" ", t).lower() if t else "" for t in texts])
    found = [(np.repeat(np.arange(len(texts)), np.diff(w.first)), (w.hashes >> np.uint64(16)).astype(np.int64) % buckets)]
    for at in range(0, len(w.data), SLICE_BYTES):
        part = w.data[at:at + SLICE_BYTES + max(PIECES) - 1]
        for begins, h in piece_hashes(part, PIECES, SLICE_BYTES):
            terms = (h >> np.uint64(16)).astype(np.int64) % buckets
            if wanted is not None:
                begins, terms = begins[wanted[terms]], terms[wanted[terms]]
            found.append((np.searchsorted(w.offsets, begins + at, side="right") - 1, terms))
    texts_at, terms = (np.concatenate(x) for x in zip(*found))
    return texts_at, terms


def telling_pairs(terms: list[np.ndarray], y: np.ndarray, expected: np.ndarray, buckets: int, block: int = 512) -> list[tuple[int, int]]:
    """Pairs of terms whose meeting explains examples that are missed, those of label 1 expected below one half.

    The pair that explains most is taken, then the next for what is still missed, until what is
    left could have come about by chance among so many pairs. Terms in most examples pair with nothing.
    """
    by_chance = 2 * np.log(buckets)
    least = max(5, int(np.ceil(by_chance / -np.log(y.mean()))))
    missed = (y == 1) & (expected < 0.5)
    of = np.repeat(np.arange(len(y)), [len(t) for t in terms])
    every = np.concatenate(terms)
    usual = np.bincount(every, minlength=buckets) > len(y) / 2
    pairs = []
    while missed.sum() >= least:
        near = np.flatnonzero((np.bincount(every[missed[of]], minlength=buckets) >= least) & ~usual)
        place = np.full(buckets, -1)
        place[near] = np.arange(len(near))
        held = place[every] >= 0
        rows, columns = of[held], place[every[held]]
        best, found = by_chance, None
        for i in range(0, len(near), block):
            left = _ones(rows, columns - i, len(y), block)
            for j in range(i, len(near), block):
                right = _ones(rows, columns - j, len(y), block)
                n, k, e = ((left * w[:, None].astype(np.float32)).T @ right for w in (np.ones(len(y)), y, expected))
                open_ones = left[missed].T @ right[missed]
                own, usually = (k + 0.1) / (n + 0.2), (e + 0.1) / (n + 0.2)
                gain = k * np.log(own / usually) + (n - k) * np.log((1 - own) / (1 - usually))
                gain[(open_ones < least) | (own < usually)] = 0
                if j == i:
                    np.fill_diagonal(gain, 0)
                if gain.max() > best:
                    best, at = gain.max(), np.unravel_index(gain.argmax(), gain.shape)
                    found = int(near[i + at[0]]), int(near[j + at[1]])
        if not found:
            break
        pairs.append(found)
        both = np.bincount(of[np.isin(every, found)], minlength=len(y)) == 2
        missed &= ~both
        expected = np.where(both, y[both].mean(), expected)
    return pairs


def _ones(rows: np.ndarray, columns: np.ndarray, n_rows: int, n_columns: int) -> np.ndarray:
    inside = (columns >= 0) & (columns < n_columns)
    x = np.zeros((n_rows, n_columns), np.float32)
    x[rows[inside], columns[inside]] = 1
    return x


class FactorizationMachine:
    """Logistic factorization machine over the terms that tell most about the label, alone or in pairs."""

    def __init__(self, buckets: int, rank: int = 4):
        self.buckets, self.rank = buckets, rank

    def _margin(self, x: np.ndarray) -> np.ndarray:
        mixed = x @ self.vectors
        return self.bias + x @ self.weights + 0.5 * ((mixed ** 2).sum(1) - x @ (self.vectors ** 2).sum(1))

    def fit(self, terms: list[np.ndarray], y: np.ndarray, n_terms: int = 512, steps: int = 600,
            rate: float = 0.05, decay: float = 1e-5) -> FactorizationMachine:
        """``terms`` has the distinct terms of each example, ``y`` its label 0 or 1.

        The machine first learns the terms that tell something alone. Where pairs of terms explain
        examples that it misses, it learns again with their terms added.
        """
        seen, toxic = np.zeros(self.buckets), np.zeros(self.buckets)
        for own_terms, label in zip(terms, y):
            seen[own_terms] += 1
            toxic[own_terms] += label
        share = y.mean()
        # Log-likelihood gain of a term's own rate over the common one. Among so many buckets,
        # gains up to the logarithm of their number come about by chance.
        own = (toxic + share) / (seen + 1)
        gain = toxic * np.log(own / share) + (seen - toxic) * np.log((1 - own) / (1 - share))
        chosen = np.argsort(-gain, kind="stable")[:n_terms]
        chosen = chosen[(gain[chosen] > np.log(self.buckets)) & (seen[chosen] >= 5)]
        expected = self._learn(terms, y, chosen, [], steps, rate, decay)
        pairs = telling_pairs(terms, y, expected, self.buckets)
        if pairs:
            self._learn(terms, y, np.union1d(chosen, np.ravel(pairs)), pairs, steps, rate, decay)
        return self

    def _learn(self, terms: list[np.ndarray], y: np.ndarray, chosen: np.ndarray, pairs: list[tuple[int, int]], steps: int,
               rate: float, decay: float) -> np.ndarray:
        """Fits all weights over the ``chosen`` terms and returns the examples' scores."""
        share = y.mean()
        self.feature = np.full(self.buckets, -1, np.int32)
        self.feature[chosen] = np.arange(len(chosen))
        known = [t[self.feature[t] >= 0] for t in terms]
        x = self._matrix(np.repeat(np.arange(len(y)), [len(t) for t in known]), np.concatenate(known), len(y))
        r = np.random.default_rng(2)
        self.bias, self.weights = np.log(share / (1 - share)), np.zeros(len(chosen))
        self.vectors = r.normal(0, 0.01, (len(chosen), self.rank))
        for pair in pairs:          # the terms of a pair start in one direction, so that they meet
            self.vectors[self.feature[list(pair)]] += r.normal(0, 0.5, self.rank)
        mean, square = [0.0, 0.0, 0.0], [0.0, 0.0, 0.0]
        for step in range(1, steps + 1):
            error = (1 / (1 + np.exp(-np.clip(self._margin(x), -30, 30))) - y) / len(y)
            mixed = x @ self.vectors
            grads = [error.sum(), x.T @ error + decay * self.weights,
                     x.T @ (error[:, None] * mixed) - (x.T @ error)[:, None] * self.vectors + decay * self.vectors]
            moves = []
            for k, g in enumerate(grads):
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                moves.append(rate * mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8))
            self.bias, self.weights, self.vectors = (self.bias - moves[0], self.weights - moves[1],
                                                     self.vectors - moves[2])
        return 1 / (1 + np.exp(-np.clip(self._margin(x), -30, 30)))

    def _matrix(self, at: np.ndarray, terms: np.ndarray, n: int) -> np.ndarray:
        f = self.feature[terms]
        x = np.zeros((n, self.feature.max() + 1))
        x[at[f >= 0], f[f >= 0]] = 1
        return x

    def predict(self, at: np.ndarray, terms: np.ndarray, n: int) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._margin(self._matrix(at, terms, n)), -30, 30)))


def train_toxicity_model(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         label: str = "toxic", max_examples: int = 12_000,
                         buckets: int = 1 << 18) -> FactorizationMachine | None:
    """Fits the machine on the whole texts of at most ``max_examples`` labelled documents.

    They are those whose ids hash lowest. Null labels are no examples. Without both kinds of
    examples there is no model.
    """
    marks = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).groupBy(
        F.col(doc_id).alias("doc_id")).agg(F.max(label).cast("double").alias("y"))
    chosen = lowest_hashed(marks.select(F.xxhash64("doc_id").alias("h"), "doc_id", "y"), marks.count(), max_examples)
    source = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(chosen, "doc_id")

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            at, terms = hashed_terms(batch.column("text").to_pylist(), buckets)
            pairs = np.unique(at * buckets + terms)
            own = np.split((pairs % buckets).astype("<i4"), np.searchsorted(pairs, np.arange(1, batch.num_rows) * buckets))
            yield pa.RecordBatch.from_arrays([batch.column("y"), pa.array([t.tobytes() for t in own], pa.binary())],
                                             names=["y", "terms"])

    found = source.select("y", "text").mapInArrow(terms_of, "y double, terms binary").toArrow()
    y = found["y"].to_numpy()
    if not len(y) or y.min() == y.max():
        return None
    terms = [np.frombuffer(t, "<i4") for t in found["terms"].to_pylist()]
    return FactorizationMachine(buckets).fit(terms, y)


def score_toxicity(documents: DataFrame, model: FactorizationMachine | None, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """(doc_id, score) per row, the score from 0 to 1.

    Null and empty texts get the score of a text without any known term. Without a model every
    score is 0. Equal rows each give one.
    """
    ids = documents.schema[doc_id].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = shared.value
        for batch in text_batches(batches):
            n = batch.num_rows
            p = np.zeros(n) if machine is None else machine.predict(
                *hashed_terms(batch.column("text").to_pylist(), machine.buckets, machine.feature >= 0), n)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(p)], names=["doc_id", "score"])

    return documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        score, f"doc_id {ids}, score double")
