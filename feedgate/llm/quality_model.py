"""Quality of a text, by a generalised additive model with pairwise interactions.

A text is described by a few measures (shares of signs, repeated words and lines, word lengths).
Each measure is cut into bins, and the model holds one lookup table per measure and one for each
of a few pairs of measures. Shallow trees learn the tables by cyclic boosting: each pass goes
round all tables and lets one small tree move each of them a little. A score is then the sum of
the table entries of a text's bins, so every table can be read as the effect of its measure.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm.tables import lowest_hashed
from feedgate.llm.text import shingle_hashes, text_batches, words_of

MEASURES = ("words", "word_bytes", "capitals", "digits", "marks", "bars", "symbols", "stops", "other_bytes",
            "new_words", "new_windows", "commonest_word", "line_words", "new_lines")
SIGNS = {"digits": b"0123456789", "marks": b"!?", "bars": b"|", "symbols": b"#*$%&<>{}[]=+~^_\\/@", "stops": b".,;:",
         "capitals": bytes(range(65, 91)), "other_bytes": bytes(range(128, 256))}


def _distinct_share(h: np.ndarray) -> tuple[float, float]:
    """Shares of different values, and of the commonest one."""
    if not len(h):
        return 1.0, 0.0
    n = np.unique(h, return_counts=True)[1]
    return len(n) / len(h), n.max() / len(h)


def measure_texts(texts: list[str | None]) -> np.ndarray:
    """One row of MEASURES per text, over the whole text; null counts as empty."""
    w = words_of(texts)
    out = np.zeros((len(texts), len(MEASURES)))
    column = {name: k for k, name in enumerate(MEASURES)}
    n_words = np.diff(w.first)
    out[:, column["words"]] = np.log1p(n_words)
    n_bytes = np.maximum(1, np.diff(w.offsets) - 1)
    for name, signs in SIGNS.items():
        table = np.zeros(256, np.uint8)
        table[list(signs)] = 1
        out[:, column[name]] = np.add.reduceat(table[w.data], w.offsets[:-1], dtype=np.int64) / n_bytes
    lengths = np.concatenate([[0], np.cumsum(w.ends - w.starts)])
    out[:, column["word_bytes"]] = (lengths[w.first[1:]] - lengths[w.first[:-1]]) / np.maximum(1, n_words)
    breaks = np.flatnonzero(w.data == 10)
    for i, (a, b) in enumerate(zip(w.first[:-1].tolist(), w.first[1:].tolist())):
        if a == b:
            continue
        h = w.hashes[a:b]
        out[i, column["new_words"]], out[i, column["commonest_word"]] = _distinct_share(h)
        out[i, column["new_windows"]] = _distinct_share(shingle_hashes(h, 3))[0]
        line = np.searchsorted(breaks, w.starts[a:b])
        first = np.flatnonzero(np.concatenate([[True], line[1:] != line[:-1]]))
        sums = np.add.reduceat(h, first)        # the words of a line, whatever their order
        out[i, column["new_lines"]] = _distinct_share(sums)[0]
        out[i, column["line_words"]] = np.log1p(len(h) / len(first))
    return out


def _cut_gain(g: np.ndarray, h: np.ndarray, ridge: float) -> np.ndarray:
    return g * g / (h + ridge)


def _tree(g: np.ndarray, h: np.ndarray, depth: int, ridge: float) -> np.ndarray:
    """Step per bin from a tree of ``depth`` levels over one measure's sums of gradients and weights."""
    if depth and len(g) > 1:
        left, weight = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gain = _cut_gain(left, weight, ridge) + _cut_gain(g.sum() - left, h.sum() - weight, ridge)
        k = int(gain.argmax()) + 1
        if gain[k - 1] > _cut_gain(g.sum(), h.sum(), ridge) + 1e-9:
            return np.concatenate([_tree(g[:k], h[:k], depth - 1, ridge), _tree(g[k:], h[k:], depth - 1, ridge)])
    return np.full(len(g), g.sum() / (h.sum() + ridge))


def _crossed(g: np.ndarray, h: np.ndarray, ridge: float) -> tuple[np.ndarray, float]:
    """Step per cell, and its gain, from the best tree with one cut in each of two measures."""
    def corners(x: np.ndarray) -> np.ndarray:
        up = x.cumsum(0).cumsum(1)
        low, right, below = up[:-1, :-1], up[:-1, -1:], up[-1:, :-1]
        return np.stack([low, right - low, below - low, up[-1, -1] - right - below + low])

    gg, hh = corners(g), corners(h)
    if not gg[0].size:
        return np.zeros_like(g), 0.0
    gain = _cut_gain(gg, hh, ridge).sum(0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    a, b, c, d = gg[:, i, j] / (hh[:, i, j] + ridge)
    step = np.empty_like(g)
    step[:i + 1, :j + 1], step[:i + 1, j + 1:], step[i + 1:, :j + 1], step[i + 1:, j + 1:] = a, b, c, d
    return step, float(gain[i, j] - _cut_gain(g.sum(), h.sum(), ridge))


class AdditiveModel:
    """Lookup tables for measures and for pairs of them; their sum is the log-odds of label 1."""

    def _bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x[:, k], side="right") for k, c in enumerate(self.cuts)], 1)

    def fit(self, x: np.ndarray, y: np.ndarray, bins: int = 32, n_pairs: int = 8, passes: int = 250,
            rate: float = 0.1, ridge: float = 5.0) -> AdditiveModel:
        def between(v: np.ndarray) -> np.ndarray:
            """Cuts midway between neighbouring values, near the quantiles."""
            values = np.unique(v)
            at = np.unique(np.searchsorted(values, np.quantile(v, np.arange(1, bins) / bins)))
            at = at[at > 0]
            return (values[at] + values[at - 1]) / 2

        self.cuts = [between(x[:, k]) for k in range(x.shape[1])]
        b, sizes = self._bins(x), [len(c) + 1 for c in self.cuts]
        self.bias = float(np.log(y.mean() / (1 - y.mean())))
        self.tables, self.pairs = [np.zeros(n) for n in sizes], {}
        margin = np.full(len(y), self.bias)

        def slopes() -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-margin))
            return y - p, p * (1 - p)

        def sums(cells: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
            g, h = slopes()
            return np.bincount(cells, g, n), np.bincount(cells, h, n)

        for _ in range(passes):
            for k, table in enumerate(self.tables):
                step = rate * _tree(*sums(b[:, k], sizes[k]), 2, ridge)
                table += step
                margin += step[b[:, k]]
        # The pairs whose cells still explain most of what the single tables leave over.
        cells = {(i, j): b[:, i] * sizes[j] + b[:, j] for i, j in combinations(range(len(sizes)), 2)}
        gains = {p: _crossed(*(s.reshape(sizes[p[0]], sizes[p[1]]) for s in sums(c, sizes[p[0]] * sizes[p[1]])), ridge)[1]
                 for p, c in cells.items()}
        self.pairs = {p: np.zeros((sizes[p[0]], sizes[p[1]])) for p in sorted(gains, key=lambda p: (-gains[p], p))[:n_pairs]}
        for _ in range(passes // 2):
            for p, table in self.pairs.items():
                step = rate * _crossed(*(s.reshape(table.shape) for s in sums(cells[p], table.size)), ridge)[0]
                table += step
                margin += step.ravel()[cells[p]]
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        b = self._bins(x)
        margin = self.bias + sum(t[b[:, k]] for k, t in enumerate(self.tables))
        for (i, j), t in self.pairs.items():
            margin = margin + t[b[:, i], b[:, j]]
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def train_quality_model(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        label: str = "quality", max_examples: int = 20_000) -> AdditiveModel | None:
    """Fits the model on the whole texts of at most ``max_examples`` labelled documents.

    They are those whose ids hash lowest. Null labels and labels without a document teach nothing;
    without both kinds of examples there is no model.
    """
    marks = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).groupBy(
        F.col(doc_id).alias("doc_id")).agg(F.max(label).cast("double").alias("y"))
    chosen = lowest_hashed(marks.select(F.xxhash64("doc_id").alias("h"), "doc_id", "y"), marks.count(), max_examples)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            x = measure_texts(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("y"), *map(pa.array, x.T.copy())], names=["y", *MEASURES])

    found = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(chosen, "doc_id").select(
        "y", "text").mapInArrow(measured, ", ".join(f"{c} double" for c in ("y", *MEASURES))).toPandas()
    found = found.sort_values(["y", *MEASURES])         # the same model whatever the order of the rows
    if found["y"].nunique() < 2:
        return None
    return AdditiveModel().fit(found[list(MEASURES)].to_numpy(), found["y"].to_numpy())


def score_quality(documents: DataFrame, model: AdditiveModel | None, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """(doc_id, score) per row, the score from 0 to 1, higher for better texts.

    Null texts score as empty ones. Without a model every score is 0.5. Equal rows each give one.
    """
    ids = documents.schema[doc_id].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            p = np.full(batch.num_rows, 0.5) if shared.value is None else shared.value.predict(
                measure_texts(batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(p)], names=["doc_id", "score"])

    return documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        score, f"doc_id {ids}, score double")
