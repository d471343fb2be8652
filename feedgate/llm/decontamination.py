"""Benchmark items inside documents, by size-partitioned MinHash containment search.

The resemblance of a short item to a long document is close to zero, so a sketch of the whole
document cannot find the item. Items are therefore partitioned by size, and for each size class
the documents are sketched in overlapping windows about as long as the items. Inside such a
window an item's containment turns into a resemblance that a few minimum hashes find almost
surely. Every document that meets an item this way is then checked exactly: the share of the
item's distinct shingles that the whole document holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from feedgate.llm.text import mix, shingle_hashes, text_batches, words_of

_SALTS = np.random.default_rng(11).integers(1, 1 << 63, 64, dtype=np.uint64)


def _minima(h: np.ndarray, n_hashes: int, step: int, blocks: int) -> np.ndarray:
    """Minimum hashes of windows of ``blocks`` blocks of ``step`` shingles, starting at each block."""
    starts = np.arange(0, len(h), step)
    out = np.empty((n_hashes, len(starts)), np.uint64)
    for k in range(n_hashes):
        least = np.minimum.reduceat(mix(h ^ _SALTS[k]), starts)
        window = least.copy()
        for j in range(1, min(blocks, len(least))):
            np.minimum(window[:-j], least[j:], out=window[:-j])
        out[k] = window
    return out


class ItemIndex:
    """A bounded block of items: shingles, and minimum hashes by size class."""

    def __init__(self, items: list[tuple], words: int, n_hashes: int):
        w = words_of([text for _, text in items])
        self.sets, classes = {}, {}
        for k, (a, b) in enumerate(zip(w.first[:-1], w.first[1:])):
            if b - a >= words:
                self.sets[k] = np.unique(shingle_hashes(w.hashes[a:b], words))
                classes.setdefault(max(2, int(len(self.sets[k]) - 1).bit_length()), []).append(k)
        self.ids = [item_id for item_id, _ in items]
        self.classes = {}
        for level, members in classes.items():
            hashes = np.stack([[mix(self.sets[k] ^ salt).min() for k in members] for salt in _SALTS[:n_hashes]])
            order = np.argsort(hashes, axis=1, kind="stable")
            self.classes[level] = (np.take_along_axis(hashes, order, 1), np.array(members)[order])

    def candidates(self, shingles: np.ndarray, text_of: np.ndarray, n_hashes: int) -> np.ndarray:
        """Distinct (text, item) pairs of which some window shares a minimum hash."""
        found = []
        for level, (hashes, members) in self.classes.items():
            step = 1 << (level - 1)
            minima = _minima(shingles, n_hashes, step, 3)
            for k in range(n_hashes):
                low = np.searchsorted(hashes[k], minima[k], "left")
                high = np.searchsorted(hashes[k], minima[k], "right")
                for at in np.flatnonzero(high > low):
                    # A window may reach into the next texts; each of them is a candidate.
                    reach = np.unique(text_of[at * step:(at + 3) * step])
                    for item in members[k, low[at]:high[at]]:
                        found.append(np.stack([reach, np.full(len(reach), item)], 1))
        return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.int64)


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         item_id: str = "item_id", item_text: str = "text", words: int = 5, percent: int = 80,
                         n_hashes: int = 20, items_per_block: int = 50_000) -> DataFrame:
    """(doc_id, item_id, n_shared, n_shingles, containment) for every item inside a document.

    An item is inside when the document holds at least ``percent`` percent of the item's
    distinct ``words``-word shingles, letters A-Z read as a-z. Items are the query set: they
    travel to the tasks in blocks of at most ``items_per_block``, and a larger set takes
    several passes over the documents. Items of fewer than ``words`` words, null ones too,
    cannot tell a leak from chance and match nothing. Null and short texts match nothing.
    Equal documents or items each give their rows.
    """
    spark = documents.sparkSession
    ids = documents.schema[doc_id].dataType.simpleString()
    items = benchmark.schema[item_id].dataType.simpleString()
    schema = f"doc_id {ids}, item_id {items}, n_shared bigint, n_shingles bigint, containment double"
    item_type = to_arrow_type(benchmark.schema[item_id].dataType)
    source = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def search(block: list[tuple]) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(shared.value, words, n_hashes)
            for batch in text_batches(batches):
                w = words_of(batch.column("text").to_pylist())
                if len(w.hashes) < words or not index.sets:
                    continue
                shingles = shingle_hashes(w.hashes, words)
                text_of = np.searchsorted(w.first, np.arange(len(shingles)), "right") - 1
                rows = []
                for t, k in index.candidates(shingles, text_of, n_hashes).tolist():
                    own = shingles[w.first[t]:max(w.first[t], w.first[t + 1] - words + 1)]
                    item = index.sets[k]
                    n = int(np.isin(item, own).sum())
                    if 100 * n >= percent * len(item):
                        rows.append((t, index.ids[k], n, len(item), n / len(item)))
                if rows:
                    at, found_items, *rest = zip(*rows)
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(at)),
                                                      pa.array(found_items, item_type), *map(pa.array, rest)],
                                                     names=["doc_id", "item_id", "n_shared", "n_shingles", "containment"])

        return source.mapInArrow(scan, schema)

    found, block = None, []
    for row in benchmark.select(item_id, item_text).toLocalIterator():
        block.append(tuple(row))
        if len(block) == items_per_block:
            found = search(block) if found is None else found.union(search(block))
            block = []
    if block or found is None:
        found = search(block) if found is None else found.union(search(block))
    return found
