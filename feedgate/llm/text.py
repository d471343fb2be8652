"""Words, shingles and word spans of many texts at once, hashed in numpy.

Words are runs of anything but ASCII white space (space, and tab to carriage return). All
hashing works on the UTF-8 bytes of a batch of texts in slices that end at white space, so
the memory needed does not depend on how long one text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

WORD_GAP = "[ \\t-\\r]+"          # the same white space, as a Java regular expression
SLICE_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)   # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[[ord(c) for c in ".!?"]] = True


@lru_cache(maxsize=1)
def _byte_values() -> tuple[np.ndarray, np.ndarray]:
    """A fixed random number per byte: with case kept, and with A-Z read as a-z."""
    exact = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    folded = exact.copy()
    folded[ord("A"):ord("Z") + 1] = exact[ord("a"):ord("z") + 1]
    return exact, folded


@lru_cache(maxsize=4)
def _powers(n: int, base: np.uint64) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


def powers(n: int, base: np.uint64) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; lengths are rounded up so that they are reused."""
    return _powers(1 << max(10, int(n - 1).bit_length()), base)[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of values[start:end] for many spans, each the same wherever the span lies."""
    if not len(values):
        return np.zeros(len(starts), np.uint64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values), _BASE), out=sums[1:])
    shift = powers(len(values) + 1, _BASE_INVERSE)[starts]
    return mix((sums[ends] - sums[starts]) * shift + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """All words of a batch of texts; text i has words first[i] to first[i + 1]."""

    first: np.ndarray
    starts: np.ndarray      # byte positions in ``data``
    ends: np.ndarray
    hashes: np.ndarray
    data: np.ndarray        # the texts' bytes, one line feed after each
    offsets: np.ndarray     # where each text begins in ``data``


def words_of(texts: list[str | bytes | None], fold_case: bool = True, prefix: int | None = None) -> Words:
    """Finds and hashes the words of all texts, given as text or UTF-8; null texts have none.

    With ``prefix``, a word's hash covers only its first bytes, that many at most.
    """
    raw = [t if isinstance(t, bytes) else (t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(r) + 1 for r in raw])]).astype(np.int64)
    values = _byte_values()[1 if fold_case else 0]
    starts, ends, hashes, at = [], [], [], 0
    while at < len(data):
        to = min(len(data), at + SLICE_BYTES)
        while not _SPACE[data[to - 1]]:       # a word longer than a slice stays whole
            more = np.flatnonzero(_SPACE[data[to:to + SLICE_BYTES]])
            to = to + int(more[0]) + 1 if len(more) else min(len(data), to + SLICE_BYTES)
        part = data[at:to]
        inside = np.concatenate([[False], ~_SPACE[part]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        s, e = edges[0::2], edges[1::2]
        hashes.append(span_hashes(values[part], s, e if prefix is None else np.minimum(e, s + prefix)))
        starts.append(s + at)
        ends.append(e + at)
        at = to
    starts = np.concatenate(starts or [np.zeros(0, np.int64)])
    return Words(np.searchsorted(starts, offsets), starts, np.concatenate(ends or [starts]),
                 np.concatenate(hashes or [np.zeros(0, np.uint64)]), data, offsets)


def piece_hashes(data: np.ndarray, sizes: tuple[int, ...], end: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, rising, where before ``end`` pieces of so many bytes begin, and their hashes.

    Pieces begin with a character and hold no white space.
    """
    values, length = _byte_values()[1][data], 0
    begins = np.flatnonzero(((data[:end] & 0xC0) != 0x80) & ~_SPACE[data[:end]])
    h = np.zeros(len(begins), np.uint64)
    for size in sizes:
        for j in range(length, size):
            inside = begins + j < len(data)
            inside[inside] = ~_SPACE[data[begins[inside] + j]]
            begins, h = begins[inside], h[inside]
            h = h * _BASE + values[begins + j]
        length = size
        yield begins, mix(h)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` words; fewer words give one for the whole sequence."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    h = np.full(n, size, np.uint64)
    for j in range(size):
        h = h * _BASE + words[j:j + n]
    return mix(h)


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles."""
    w = words_of(texts)
    runs = shingle_hashes(w.hashes, size) if len(w.hashes) >= size else w.hashes[:0]
    for a, b in zip(w.first[:-1].tolist(), w.first[1:].tolist()):
        h = runs[a:b - size + 1].copy() if b - a >= size else shingle_hashes(w.hashes[a:b], size)
        h.sort()
        yield h[np.concatenate([[True], h[1:] != h[:-1]])] if len(h) > 1 else h


def sentence_starts(w: Words, a: int, b: int) -> np.ndarray:
    """Positions among words a..b at which a sentence begins: the first word, and every word
    after one that ends in . ! or ? or after a line feed."""
    if a == b:
        return np.zeros(0, np.int64)
    after_end = _SENTENCE_END[w.data[w.ends[a:b - 1] - 1]]
    lines = np.flatnonzero(w.data[w.starts[a]:w.ends[b - 1]] == 10) + w.starts[a]
    seen = np.searchsorted(lines, w.starts[a:b])
    return np.concatenate([[0], np.flatnonzero(after_end | (seen[1:] > seen[:-1])) + 1])


def text_batches(batches: Iterator[pa.RecordBatch], max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts Arrow batches into runs of rows of at most ``max_bytes``, one row at least."""
    for batch in batches:
        at = 0
        while at < batch.num_rows:
            n = batch.num_rows - at
            while n > 1 and batch.slice(at, n).nbytes > max_bytes:
                n = (n + 1) // 2
            yield batch.slice(at, n)
            at += n


def signed(h: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's bigint."""
    return h.view(np.int64)
