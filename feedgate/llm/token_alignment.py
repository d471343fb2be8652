"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other.

Every text is tokenized whole by a byte-level vocabulary (A) and by a piece vocabulary (B).
Places where tokens of both end, and where both go on with a token that opens with a space,
are anchors. They cut a document into windows of a few ids, mostly one word each. The same
windows come back all the time, so the alignment inside a window is looked up by its two id
tuples and worked out only once. Inside a window, every common end closes a group; all tokens
of A and B in a group are linked.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgate.llm.packing import byte_level_encoding
from feedgate.llm.tables import written
from feedgate.llm.text import text_batches

SPACE_MARK = "▁"
ID_BITS = 21                    # vocabularies of up to two million ids
MANY = 64                       # links in a group from which equal ones are counted at once
MAX_KNOWN_LINKS = 1 << 21       # links kept for windows seen before; beyond that they are forgotten


class _Windows:
    """Windows seen before, numbered by their (A ids, B ids), and their alignments by number."""

    def __init__(self, names: list[str]):
        self.numbers: dict[tuple[tuple[int, ...], tuple[int, ...]], int] = {}
        self.names, self.texts = names, []
        self.groups, self.links, self.first_pair = array("q"), array("q"), array("q", [0])
        self.pairs, self.times = array("q"), array("q")

    def number(self, a: np.ndarray, b: np.ndarray, to_a: np.ndarray, to_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each window, given where it ends in the ids of A and B, and which windows are
        the first of their kind. Those get the next numbers, in order; ``learn`` must follow."""
        first, kind = _equal_windows(a, b, to_a, to_b)
        order = np.argsort(first)
        ends = (v[first[order]].tolist() for v in (np.append(0, to_a[:-1]), to_a, np.append(0, to_b[:-1]), to_b))
        ids_a, ids_b, seen, number = tuple(a.tolist()), tuple(b.tolist()), self.numbers, self.numbers.setdefault
        highest = len(seen) - 1
        in_order = np.array([number((ids_a[i:j], ids_b[k:m]), len(seen)) for i, j, k, m in zip(*ends)])
        highest = np.maximum.accumulate(np.append(highest, in_order))
        new = np.zeros(len(to_a), bool)
        new[first[order[highest[1:] > highest[:-1]]]] = True
        numbers = np.empty_like(in_order)
        numbers[order] = in_order
        return numbers[kind], new

    def learn(self, window: np.ndarray, n_windows: int, a: np.ndarray, b: np.ndarray, a_from: np.ndarray,
              a_to: np.ndarray, b_from: np.ndarray, b_to: np.ndarray) -> None:
        """Adds ``n_windows`` windows, given each group's window and its ranges in the ids of A and B."""
        p, q = a_to - a_from, b_to - b_from
        self.groups.extend(np.bincount(window, minlength=n_windows).tolist())
        self.links.extend(np.bincount(window, p * q, n_windows).astype(np.int64).tolist())
        # The groups' ids as text, those of A before those of B, each with the sign that follows it.
        g, r = _spread(p + q)
        of_a = r < p[g]
        ids = np.where(of_a, a[np.minimum(a_from[g] + r, len(a) - 1)], b[np.maximum(b_from[g] + r - p[g], 0)])
        sign = np.where(r + 1 == p[g], 1, np.where(r + 1 == (p + q)[g], 2, 0))
        named = list(map(self.names.__getitem__, (3 * ids + sign).tolist()))
        ends = np.cumsum(np.bincount(window, p + q, n_windows)).astype(np.int64).tolist()
        self.texts.extend(["".join(named[i:j]) for i, j in zip([0, *ends], ends)])
        # All links of the usual small groups at once; equal ids of long groups are counted first, so
        # that no group can fill the memory.
        few = np.flatnonzero(p * q <= MANY)
        g, r = _spread((p * q)[few])
        g = few[g]
        found = [(window[g], a[a_from[g] + r // q[g]] << ID_BITS | b[b_from[g] + r % q[g]], np.ones(len(g), np.int64))]
        for k in np.flatnonzero(p * q > MANY).tolist():
            x, n = np.unique(a[a_from[k]:a_to[k]], return_counts=True)
            y, m = np.unique(b[b_from[k]:b_to[k]], return_counts=True)
            pairs = (x[:, None] << ID_BITS | y).ravel()
            found.append((np.full(len(pairs), window[k]), pairs, (n[:, None] * m).ravel()))
        of, pairs, times = map(np.concatenate, zip(*found))
        order = np.argsort(of, kind="stable")
        self.first_pair.extend((len(self.pairs) + np.cumsum(np.bincount(of, minlength=n_windows))).tolist())
        self.pairs.frombytes(pairs[order].tobytes())
        self.times.frombytes(times[order].tobytes())


def _spread(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every item of consecutive runs of these sizes, its run and its place in the run."""
    run = np.repeat(np.arange(len(sizes)), sizes)
    return run, np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _equal_windows(a: np.ndarray, b: np.ndarray, to_a: np.ndarray, to_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each kind of window stands first, and the kind of every window.

    Windows are sorted by a 64-bit hash of their ids and compared with the first of their hash. If one
    differs from it, which hardly ever happens, every window counts as a kind of its own.
    """
    hashes, parts = np.zeros(len(to_a), np.uint64), []
    for ids, to, factor in ((a, to_a, 0x9E3779B97F4A7C15), (b, to_b, 0xC2B2AE3D27D4EB4F)):
        start = np.append(0, to[:-1])
        window, place = _spread(to - start)
        mixed = (ids + (place << ID_BITS) + 1).astype(np.uint64) * np.uint64(factor)
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(factor)
        hashes += np.add.reduceat(mixed ^ mixed >> np.uint64(32), start)
        parts.append((ids, start, to - start, window, place))
    _, first, kind = np.unique(hashes, return_index=True, return_inverse=True)
    model = first[kind]
    if all(np.array_equal(n[model], n) and np.array_equal(ids[start[model][window] + place], ids)
           for ids, start, n, window, place in parts):
        return first, kind
    return np.arange(len(to_a)), np.arange(len(to_a))


class TokenAligner:
    """Aligns texts under two vocabulary files; made once per task."""

    def __init__(self, byte_level: str, pieces: str):
        self.a, self.b = byte_level_encoding(byte_level), sentencepiece.SentencePieceProcessor(model_file=pieces)
        a_bytes = [b""] * self.a.n_vocab
        for i in range(self.a.n_vocab):
            try:
                a_bytes[i] = self.a.decode_single_token_bytes(i)
            except KeyError:        # ids of special tokens never occur
                continue
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.IsByte(i) else p.replace(SPACE_MARK, " ").encode()
                        for i, p in enumerate(self.b.id_to_piece(list(range(self.b.get_piece_size()))))]
        self.a_lengths, self.b_lengths = (np.array(list(map(len, x)), np.int64) for x in (a_bytes, self.b_bytes))
        self.a_opens, self.b_opens = (np.array([t[:1] == b" " for t in x]) for x in (a_bytes, self.b_bytes))
        self.names = [f"{i}{sign}" for i in range(max(len(a_bytes), len(self.b_bytes))) for sign in ",|;"]
        self.known = _Windows(self.names)

    def tokenize(self, text: str | None) -> tuple[list[int], list[int]]:
        """Both id lists; none if the text is null or empty or one vocabulary changes it."""
        if text:
            whole = (" " + text).encode("utf-8", "surrogatepass")
            b = self.b.encode(text)
            if b"".join(map(self.b_bytes.__getitem__, b)) == whole:
                a = self.a.encode_ordinary(" " + text)
                if self.a.decode_bytes(a) == whole:
                    return a, b
        return [], []

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, ...]:
        """Per text n_a, n_b, n_groups, n_links and its groups; then all texts' distinct links as
        (first place of each text, link, times), a link being A's id shifted by ID_BITS, plus B's."""
        if len(self.known.pairs) > MAX_KNOWN_LINKS:
            self.known = _Windows(self.names)
        tokens = [self.tokenize(t) for t in texts]
        n_a, n_b = (np.array([len(t[k]) for t in tokens], np.int64) for k in (0, 1))
        a, b = (np.fromiter(chain.from_iterable(t[k] for t in tokens), np.int64, n.sum()) for k, n in ((0, n_a), (1, n_b)))
        if not len(a):
            none = np.zeros(0, np.int64)
            return n_a, n_b, n_a, n_a, [""] * len(texts), np.zeros(len(texts) + 1, np.int64), none, none
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        ends = np.zeros((2, a_ends[-1] + 1), bool)
        ends[0, a_ends] = ends[1, b_ends] = True
        both_a, both_b = np.flatnonzero(ends[1, a_ends]), np.flatnonzero(ends[0, b_ends])
        # Every text opens with a space, so its beginning is an anchor too.
        anchor = self.a_opens[np.append(a, 0)[both_a + 1]] & self.b_opens[np.append(b, 0)[both_b + 1]]
        anchor[-1] = True
        to_a, to_b = both_a[anchor] + 1, both_b[anchor] + 1
        known = self.known
        n_known = len(known.texts)
        numbers, new = known.number(a, b, to_a, to_b)
        # New windows are aligned where they stand first.
        window = np.cumsum(anchor) - anchor         # of each group
        own = new[window]
        known.learn(numbers[window[own]] - n_known, int(new.sum()), a, b,
                    *(x[own] for ends in (both_a + 1, both_b + 1) for x in (np.concatenate([[0], ends[:-1]]), ends)))
        # Windows of each text, then the links of each window.
        first = np.searchsorted(to_a, np.concatenate([[0], np.cumsum(n_a)]), side="right")
        texts_of = list(map(known.texts.__getitem__, numbers.tolist()))
        own = ["".join(texts_of[x:y])[:-1] for x, y in zip(first[:-1].tolist(), first[1:].tolist())]
        sums = [np.concatenate([[0], np.cumsum(np.array(v)[numbers])])[first] for v in (known.groups, known.links)]
        starts = np.array(known.first_pair)
        sizes = (starts[1:] - starts[:-1])[numbers]
        at = np.repeat(starts[numbers] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        text_of = np.repeat(np.repeat(np.arange(len(texts)), np.diff(first)), sizes)
        width = 1 << 2 * ID_BITS
        links = text_of * width + np.array(known.pairs)[at]
        order = np.argsort(links)
        links, times = links[order], np.array(known.times)[at][order]
        new = np.flatnonzero(np.concatenate([[True], links[1:] != links[:-1]]))
        links, times = links[new], np.add.reduceat(times, new)
        return (n_a, n_b, np.diff(sums[0]), np.diff(sums[1]), own,
                np.searchsorted(links, np.arange(len(texts) + 1) * width), links % width, times)


def align_tokenizers(documents: DataFrame, byte_level: str | None = None, pieces: str | None = None,
                     doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row doc_id, n_a, n_b, n_groups, n_links, groups, links and times.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: the ids of A and of B in each group, in order.
    ``links`` has the distinct linked id pairs (A's id shifted left by ID_BITS, plus B's id) and
    ``times`` how often each occurs in the text. A null or empty text, and one that a
    vocabulary does not give back unchanged, has zeros and empty values. Equal rows each give one.
    The files default to byte_bpe_50k.json and piece_bpe_32k.model in the folder that TOKENIZER_DIR
    names; every executor must see them. Strings of special tokens are plain text.
    """
    byte_level = byte_level or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "times"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = TokenAligner(byte_level, pieces)
        for batch in text_batches(batches, 1 << 20):
            *counts, groups, first, links, times = aligner.align(batch.column("text").to_pylist())
            lists = [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(v)) for v in (links, times)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, counts), pa.array(groups, pa.string()),
                                              *lists], names=names)

    ids = documents.schema[doc_id].dataType.simpleString()
    return documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        align, f"doc_id {ids}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
               "links array<bigint>, times array<bigint>")


def rate_links(aligned: DataFrame, max_common: int = 1 << 18) -> DataFrame:
    """``aligned`` without links and times, and with n_best and count_sum.

    A link's count is the number of rows that hold it. ``n_best`` counts a row's link occurrences
    whose count is the highest that their id of A has with any id of B, ties included; ``count_sum``
    adds up the counts of all its link occurrences. At most ``max_common`` of the most frequent
    links, which stand in most rows, are sent to every task; the others are joined by shuffle.
    """
    rows = written(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    of_a = Window.partitionBy(F.shiftright("link", ID_BITS))     # one row per id of B at most
    counts = rows.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    counts = written(counts.select("link", "n", (F.col("n") == F.max("n").over(of_a)).alias("best")), "link-counts")
    level = F.floor(4 * F.log2("n")).cast("int")
    held, least = 0, 1 << 10
    for r in sorted(counts.groupBy(level.alias("level")).agg(F.count("*").alias("links")).collect(), reverse=True):
        held += r["links"]
        if held > max_common:
            break
        least = r["level"]
    common = counts.where(level >= least)
    uses = rows.select("row", F.inline(F.arrays_zip(F.col("links").alias("link"), F.col("times").alias("times"))))
    rated = uses.join(F.broadcast(common), "link").union(
        uses.join(F.broadcast(common.select("link")), "link", "left_anti").join(counts.where(level < least), "link"))
    sums = rated.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                    F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    zero = F.lit(0).cast("bigint")
    return rows.drop("links", "times").join(sums, "row", "left").drop("row").withColumns(
        {c: F.coalesce(c, zero) for c in ("n_best", "count_sum")})
