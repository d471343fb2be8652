"""Language of a text, by a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of the text, each filter keeps its
strongest response, and a softmax layer turns the responses into languages. The network is
trained in numpy on a bounded sample of labelled windows. Every window of a text is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm.tables import lowest_hashed
from feedgate.llm.text import text_batches

WINDOW = 256
WIDTHS = (2, 3, 4)
UNKNOWN = "und"


class ByteCnn:
    """Per width, ``filters`` filters given by one weight for each byte at each position."""

    def __init__(self, languages: list[str], filters: int = 16, seed: int = 3):
        r = np.random.default_rng(seed)
        self.languages, self.filters = languages, filters
        self.params = [r.normal(0, 0.3, (w, 256, filters)).astype(np.float32) for w in WIDTHS]
        self.params.append(r.normal(0, 0.1, (filters * len(WIDTHS) + 1, len(languages))).astype(np.float32))

    def _responses(self, x: np.ndarray, where: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        pooled, places = [np.ones((len(x), 1), np.float32)], []
        for w, table in zip(WIDTHS, self.params):
            n = x.shape[1] - w + 1
            z = table[0].take(x[:, :n], axis=0)
            for j in range(1, w):
                z += table[j].take(x[:, j:j + n], axis=0)
            if where:
                places.append(z.argmax(axis=1))
            pooled.append(np.maximum(z.max(axis=1), 0))
        return np.concatenate(pooled, axis=1), places

    @staticmethod
    def _softmax(z: np.ndarray) -> np.ndarray:
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probabilities of the languages for each window (rows of bytes)."""
        parts = [self._softmax(self._responses(x[i:i + 128])[0] @ self.params[-1]) for i in range(0, len(x), 128)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.languages)), np.float32)

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.01) -> ByteCnn:
        r = np.random.default_rng(1)
        mean, square, step = [np.zeros_like(p) for p in self.params], [np.zeros_like(p) for p in self.params], 0
        for _ in range(epochs):
            order = r.permutation(len(x))
            for at in range(0, len(x), batch):
                rows = order[at:at + batch]
                pooled, places = self._responses(x[rows], where=True)
                error = self._softmax(pooled @ self.params[-1])
                error[np.arange(len(rows)), y[rows]] -= 1
                error /= len(rows)
                back = (error @ self.params[-1].T) * (pooled > 0)
                grads = []
                for k, (w, place) in enumerate(zip(WIDTHS, places)):
                    g = np.zeros_like(self.params[k])
                    part = back[:, 1 + k * self.filters:1 + (k + 1) * self.filters]
                    for j in range(w):
                        np.add.at(g[j], (np.take_along_axis(x[rows], place + j, 1), np.arange(self.filters)), part)
                    grads.append(g)
                grads.append(pooled.T @ error)
                step += 1
                for p, g, m, v in zip(self.params, grads, mean, square):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        return self


def windows_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in rows of WINDOW, filled up with spaces, and each row's text."""
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    counts = [max(1, -(-len(b) // WINDOW)) for b in raw]
    data = b"".join(b.ljust(n * WINDOW) for b, n in zip(raw, counts))
    return np.frombuffer(data, np.uint8).reshape(-1, WINDOW), np.repeat(np.arange(len(raw)), counts)


def train_language_model(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                         max_windows: int = 8000) -> ByteCnn | None:
    """Fits the network on one window of each of at most ``max_windows`` labelled texts.

    The texts are those whose ids hash lowest, whatever their order. Rows with a null label or
    without a letter are no examples; without examples there is no model.
    """
    long = F.greatest(F.length(text) - WINDOW, F.lit(1))
    n_labelled = labelled.where(F.col(lang).isNotNull()).count()
    sample = lowest_hashed(labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.xxhash64(doc_id).alias("h"), F.substring(
            F.col(text), F.pmod(F.xxhash64(F.col(doc_id), F.lit(1)), long).cast("int") + 1, F.lit(WINDOW)).alias("text"),
        F.col(lang).alias("lang")), n_labelled, max_windows).toPandas()
    if sample.empty:
        return None
    languages = sorted(sample["lang"].unique())
    rows, of = windows_of(sample["text"].tolist())
    first = np.flatnonzero(np.diff(np.concatenate([[-1], of])))
    return ByteCnn(languages).fit(rows[first], np.searchsorted(languages, sample["lang"].to_numpy(str)))


def identify_language(documents: DataFrame, model: ByteCnn | None, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Per row doc_id, lang_pred and score.

    The score is the mean probability of the language over all windows of the text. Null texts
    and texts without a letter are ``und`` with score 0, and so is everything if there is no
    model. Equal rows each give one.
    """
    ids = documents.schema[doc_id].dataType.simpleString()
    source = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                              F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("letter"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cnn = shared.value
        for batch in text_batches(batches):
            names, scores = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            at = np.flatnonzero(batch.column("letter").to_numpy(zero_copy_only=False))
            if cnn is not None and len(at):
                rows, of = windows_of(batch.column("text").take(pa.array(at)).to_pylist())
                p = np.add.reduceat(cnn.predict(rows), np.flatnonzero(np.diff(np.concatenate([[-1], of]))), axis=0)
                p /= np.bincount(of)[:, None]
                for i, best, score in zip(at, p.argmax(axis=1), p.max(axis=1)):
                    names[i], scores[i] = cnn.languages[best], min(1.0, float(score))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                                             names=["doc_id", "lang_pred", "score"])

    return source.mapInArrow(predict, f"doc_id {ids}, lang_pred string, score double")
