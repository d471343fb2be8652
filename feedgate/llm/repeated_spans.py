"""Removal of passages that repeat across documents, by sliding runs of sentences.

At every sentence a run of consecutive sentences begins, and another ends, that is just long
enough to count as a passage. All runs of all documents meet by their hash. The first
occurrence of a run stays, and the sentences of every other occurrence are removed. Of a longer
passage that repeats, each sentence is covered: those near its end by the runs that end there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm.tables import written
from feedgate.llm.text import sentence_starts, signed, span_hashes, text_batches, words_of


def _sentence_runs(w, a: int, b: int, min_sentences: int, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-last sentence of each run, for words a..b of one text."""
    begins = np.append(sentence_starts(w, a, b), b - a)
    n = len(begins) - 1
    at = np.arange(n)
    several = np.where(np.diff(begins) >= 2 * min_words, 1, min_sentences)
    last = np.maximum(np.searchsorted(begins, begins[:-1] + min_words), at + several)
    first = np.minimum(np.searchsorted(begins, begins[1:] - min_words, side="right") - 1, at + 1 - several)
    forward, backward = last <= n, first >= 0
    runs = np.unique(np.concatenate([at[forward] * (n + 1) + last[forward],
                                     first[backward] * (n + 1) + at[backward] + 1]))
    return np.stack([runs // (n + 1), runs % (n + 1)]), begins


def remove_repeated_spans(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          min_sentences: int = 2, min_words: int = 20) -> DataFrame:
    """Documents without passages that already stand elsewhere.

    Returns per row doc_id, text (what stays), n_sentences, n_removed and removed, the removed
    byte ranges of the text as an array of (start, end). A run begins at each sentence and goes
    on until it has ``min_sentences`` sentences and ``min_words`` words, and another ends at each
    sentence and reaches back as far; a sentence of twice as many words is a run by itself.
    Sentences end at . ! ? or a line feed. Of equal runs the one in the smallest doc_id stays,
    then the one that comes first in the text; it must not overlap the other to count as a repeat. Case counts, white
    space between words does not. Rows equal in id and text are one document and are treated
    alike. Null texts stay null, and texts shorter than a run stay as they are.
    """
    ids = documents.schema[doc_id].dataType.simpleString()
    source = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).withColumn(
        "text_hash", F.xxhash64("text"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            w = words_of(batch.column("text").to_pylist(), fold_case=False)
            at, hashes, firsts, lasts = [], [], [], []
            for i, (a, b) in enumerate(zip(w.first[:-1].tolist(), w.first[1:].tolist())):
                if b - a < min_words:
                    continue
                (first, last), begins = _sentence_runs(w, a, b, min_sentences, min_words)
                hashes.append(span_hashes(w.hashes[a:b], begins[first], begins[last]))
                at.append(np.full(len(first), i))
                firsts.append(first)
                lasts.append(last)
            if at:
                at = pa.array(np.concatenate(at))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(at), batch.column("text_hash").take(at),
                     pa.array(signed(np.concatenate(hashes))), pa.array(np.concatenate(firsts).astype(np.int32)),
                     pa.array(np.concatenate(lasts).astype(np.int32))],
                    names=["doc_id", "text_hash", "run", "first", "last"])

    found = written(source.mapInArrow(runs, f"doc_id {ids}, text_hash bigint, run bigint, first int, last int"), "runs")
    place = F.struct("doc_id", "text_hash", "first", "last")
    repeated = found.groupBy("run").agg(F.min(place).alias("keep"), F.max(place).alias("other")).where(
        "keep <> other").select("run", "keep")
    same_text = F.col("doc_id").eqNullSafe(F.col("keep.doc_id")) & (F.col("text_hash") == F.col("keep.text_hash"))
    covered = found.join(repeated, "run").where(~same_text | (F.col("first") >= F.col("keep.last")))
    covered = covered.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("first", "last")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            texts = batch.column("text").to_pylist()
            w, rows = words_of(texts), []
            for i, (t, spans) in enumerate(zip(texts, batch.column("spans").to_pylist())):
                a, b = int(w.first[i]), int(w.first[i + 1])
                begins = sentence_starts(w, a, b)
                if not spans:
                    rows.append((t, len(begins), 0, []))
                    continue
                depth = np.zeros(len(begins) + 1, np.int64)
                for s in spans:
                    depth[s["first"]] += 1
                    depth[s["last"]] -= 1
                gone = np.cumsum(depth)[:-1] > 0
                edges = np.append(w.starts[a + begins], w.offsets[i + 1] - 1) - w.offsets[i]
                edges[0] = 0
                raw = (t or "").encode("utf-8", "surrogatepass")
                kept = b"".join(raw[edges[k]:edges[k + 1]] for k in np.flatnonzero(~gone))
                turns = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]])))
                rows.append((kept.decode("utf-8", "surrogatepass"), len(begins), int(gone.sum()),
                             [{"start": int(edges[x]), "end": int(edges[y])} for x, y in zip(turns[::2], turns[1::2])]))
            t, n, removed, ranges = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(t, pa.string()), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(ranges, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=["doc_id", "text", "n_sentences", "n_removed", "removed"])

    joined = source.alias("d").join(
        covered.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("d.text_hash") == F.col("c.text_hash")),
        "left").select("d.doc_id", "d.text", "c.spans")
    return joined.mapInArrow(cut, f"doc_id {ids}, text string, n_sentences bigint, n_removed bigint, "
                                  "removed array<struct<start: bigint, end: bigint>>")
