"""Collocations: word pairs and triples that stand together more often than their parts suggest.

Phrases are counted level by level. First the words of each language are counted. Frequent
words are ranked, so that a pair of them is a cell of a large square, which is cut into tiles.
Common words meet in the first tiles, whose cells are counted in place by one dense array each;
thinly filled tiles, and pairs with an unranked word, are sorted and counted as coordinates.
Frequent pairs are then ranked in their turn, and a triple is a pair and a word in the same kind
of tiles. A phrase can only be frequent if its parts are, and a bit table of fixed size lets the
tasks pass over most others.

Words and phrases are told apart by 64-bit hashes while they are counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.llm.tables import written
from feedgate.llm.text import mix, signed, text_batches, words_of

PIECE_ENDS, BLANKS = b".,;:!?\n\v\f\r", b" \t"
# Every sign that ends a piece becomes a line feed and every blank a space.
_PLAIN = bytes.maketrans(PIECE_ENDS + BLANKS, b"\n" * len(PIECE_ENDS) + b" " * len(BLANKS))
SIDE = 1024                 # of a tile
RANKS = 4 * SIDE            # ranked words or phrases; 16 tiles
FULL = 16                   # a tile is dense from one pair to so many cells
FILTER_BITS = 24
HELD_PAIRS = 1 << 21        # pairs that a task gathers before it counts them


@dataclass(frozen=True)
class Frequent:
    """What tasks know of the frequent phrases of one length: a bit table and the top ranks."""

    bits: np.ndarray
    hashes: np.ndarray      # of the ranked phrases, sorted
    ranks: np.ndarray

    def may_hold(self, h: np.ndarray) -> np.ndarray:
        at = h >> np.uint64(64 - FILTER_BITS)
        return (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)

    def rank(self, h: np.ndarray) -> np.ndarray:
        """Rank by frequency from 0, or -1."""
        if not len(self.hashes):
            return np.full(len(h), -1)
        at = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
        return np.where(self.hashes[at] == h, self.ranks[at], -1)

    def ranked(self) -> np.ndarray:
        out = np.zeros(len(self.hashes), np.uint64)
        out[self.ranks] = self.hashes
        return out


def frequent_phrases(phrases: DataFrame) -> Frequent:
    """From (h, n) of the phrases that are frequent enough; what reaches the driver has a fixed size."""
    place = F.shiftrightunsigned("h", 64 - FILTER_BITS)
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    rows = phrases.select(F.shiftright(place, 6).alias("w"), place.alias("place")).withColumn(
        "b", F.expr("shiftleft(1L, cast(place & 63 as int))")).groupBy("w").agg(F.bit_or("b").alias("b")).toArrow()
    bits[rows["w"].to_numpy()] = rows["b"].to_numpy().view(np.uint64)
    top = phrases.orderBy(F.desc("n"), "h").select("h").limit(RANKS).toArrow()["h"].to_numpy().view(np.uint64)
    order = np.argsort(top)
    return Frequent(bits, top[order], order)


def joined_hash(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a << np.uint64(1) | a >> np.uint64(63)) ^ b


def _joined_hash(a: Column, b: Column) -> Column:
    return F.shiftleft(a, 1).bitwiseOR(F.shiftrightunsigned(a, 63)).bitwiseXOR(b)


def count_pairs(left: np.ndarray, right: np.ndarray, firsts: Frequent, seconds: Frequent
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (left, right) with their counts, by tiles."""
    i, j = firsts.rank(left), seconds.rank(right)
    ranked = (i >= 0) & (j >= 0)
    tile = np.where(ranked, i // SIDE * (RANKS // SIDE) + j // SIDE, (RANKS // SIDE) ** 2)
    sizes = np.bincount(tile, minlength=(RANKS // SIDE) ** 2 + 1)
    out, sparse = [], ~ranked
    for t in range(len(sizes) - 1):
        own = tile == t
        if sizes[t] * FULL < SIDE * SIDE:
            sparse |= own
            continue
        cells = np.bincount(i[own] % SIDE * SIDE + j[own] % SIDE, minlength=SIDE * SIDE)
        at = np.flatnonzero(cells)
        out.append((firsts.ranked()[t // (RANKS // SIDE) * SIDE + at // SIDE],
                    seconds.ranked()[t % (RANKS // SIDE) * SIDE + at % SIDE], cells[at]))
    left, right = left[sparse], right[sparse]
    _, first, n = np.unique(mix(joined_hash(left, right)), return_index=True, return_counts=True)
    out.append((left[first], right[first], n))
    return tuple(np.concatenate(x) for x in zip(*out))


def _language_hash(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")


class _Text:
    """The words of a batch of texts, hashed with their language, and where a piece ends."""

    def __init__(self, batch: pa.RecordBatch):
        self.langs = batch.column("lang").to_pylist()
        self.words = w = words_of([(t or "").encode("utf-8", "surrogatepass").translate(_PLAIN)
                                   for t in batch.column("text").to_pylist()])
        self.text_of = np.repeat(np.arange(batch.num_rows), np.diff(w.first))
        salt = {lang: _language_hash(lang) for lang in set(self.langs)}
        self.hashes = mix(w.hashes ^ np.array([salt[lang] for lang in self.langs], np.uint64)[self.text_of])
        # A word goes on to the next one if no line feed lies between them; texts end in one.
        breaks = np.flatnonzero(w.data == 10)
        seen = np.searchsorted(breaks, w.starts)
        self.goes_on = seen[1:] == seen[:-1]


def _count_words(source: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            t = _Text(batch)
            h, first, n = np.unique(t.hashes, return_index=True, return_counts=True)
            whole = t.words.data.tobytes()
            found = [whole[a:b].lower() for a, b in zip(t.words.starts[first].tolist(), t.words.ends[first].tolist())]
            langs = pa.array(t.langs, pa.string()).take(pa.array(t.text_of[first]))
            yield pa.RecordBatch.from_arrays([langs, pa.array(found, pa.binary()).cast(pa.string()), pa.array(signed(h)),
                                              pa.array(n)], names=["lang", "word", "h", "n"])

    return source.mapInArrow(count, "lang string, word string, h bigint, n bigint").groupBy("lang", "word", "h").agg(
        F.sum("n").alias("n"))


def _count_longer(source: DataFrame, words: Frequent, pairs: Frequent | None, min_count: int) -> DataFrame:
    """(first, last, n): frequent pairs of words or, given the frequent pairs, of a pair and a word."""
    shared = source.sparkSession.sparkContext.broadcast((words, pairs))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs = shared.value
        held, n_held = [], 0

        def counted() -> pa.RecordBatch:
            a, b, n = count_pairs(*map(np.concatenate, zip(*held)), pairs or words, words)
            return pa.RecordBatch.from_arrays([pa.array(signed(a)), pa.array(signed(b)), pa.array(n)],
                                              names=["first", "last", "n"])

        for batch in text_batches(batches):
            t = _Text(batch)
            often = words.may_hold(t.hashes)
            at = np.flatnonzero(t.goes_on & often[:-1] & often[1:])
            first, last = t.hashes[at], t.hashes[at + 1]
            if pairs is not None:
                pair = joined_hash(first, last)
                often = pairs.may_hold(pair)
                at, pair, last = at[often], pair[often], last[often]
                follows = np.flatnonzero(at[1:] == at[:-1] + 1)
                first, last = pair[follows], last[follows + 1]
            held.append((first, last))
            n_held += len(first)
            if n_held >= HELD_PAIRS:
                yield counted()
                held, n_held = [], 0
        if held:
            yield counted()

    return source.mapInArrow(count, "first bigint, last bigint, n bigint").groupBy("first", "last").agg(
        F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)), exactly, in whole numbers of up to 38 digits."""
    a, left, right = (c.cast("decimal(16,0)") for c in (a, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), left * right)


def mine_collocations(documents: DataFrame, text: str = "text", lang: str = "lang", min_count: int = 10,
                      inside_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language: lang, rank, phrase, a, l, r, n, score.

    Letters A-Z count as a-z. Texts are cut into pieces at . , ; : ! ? and line ends, and pieces
    into words at blanks. A phrase of two or three words that occurs ``a`` times within pieces, at
    least ``min_count``, is cut into two parts that occur l and r times; its score is a million
    times a * a / (l * r), rounded down, at the cut where that is lowest (the first of equal ones).
    A pair is left out if a frequent triple that holds it occurs at least ``inside_percent``
    percent as often. n counts all words of the language. Ranks go by score, then a, then the
    phrase. A null language is ``und``, a null text empty; equal rows each count.
    """
    source = documents.select(F.col(text).alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"))
    all_words = written(_count_words(source), "words")
    totals = all_words.groupBy("lang").agg(F.sum("n").alias("total"))
    words = written(all_words.where(F.col("n") >= min_count), "frequent-words")
    known_words = frequent_phrases(words)
    pairs = _count_longer(source, known_words, None, min_count)
    pairs = written(pairs.withColumn("h", _joined_hash(F.col("first"), F.col("last"))), "frequent-pairs")
    triples = written(_count_longer(source, known_words, frequent_phrases(pairs), min_count), "frequent-triples")

    def named(*names: str) -> list[Column]:
        return [F.col(old).alias(new) for old, new in zip(("h", "word", "n"), names)]

    two = pairs.join(words.select("lang", *named("first", "w1", "l")), "first").join(
        words.select(*named("last", "w2", "r")), "last").select(
            "lang", "first", "last", "h", "w1", "w2", F.col("n").alias("a"), "l", "r")
    two = written(two, "pairs")
    front = two.select("lang", F.col("h").alias("first"), F.col("last").alias("middle"), "w1", "w2",
                       F.col("l").alias("n1"), F.col("a").alias("n12"))
    back = two.select(F.col("first").alias("middle"), "last", F.col("h").alias("h23"), F.col("w2").alias("w3"),
                      F.col("a").alias("n23"), F.col("r").alias("n3"))
    three = written(triples.join(front, "first").join(back, ["middle", "last"]), "triples")
    inside = three.select(F.explode(F.array("first", "h23")).alias("h"), "n").groupBy("h").agg(F.max("n").alias("longer"))
    lone = two.join(inside, "h", "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a")))
    early, late = _score(F.col("n"), F.col("n1"), F.col("n23")), _score(F.col("n"), F.col("n12"), F.col("n3"))
    cut = F.when(early <= late, F.struct(F.col("n1").alias("l"), F.col("n23").alias("r"), early.alias("score"))).otherwise(
        F.struct(F.col("n12").alias("l"), F.col("n3").alias("r"), late.alias("score")))
    found = lone.select("lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), "a", "l", "r",
                        _score(F.col("a"), F.col("l"), F.col("r")).alias("score")).union(
        three.select("lang", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), F.col("n").alias("a"), cut.alias("c")).select(
            "lang", "phrase", "a", "c.l", "c.r", "c.score"))
    found = written(found, "collocations")
    # The best of each of many parts of a language, then the best of those, so no task sorts a whole language.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    parts = found.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(1 + found.count() // 100_000)))
    for by in (["lang", "part"], ["lang"]):
        parts = parts.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(
            F.col("rank") <= top)
    return parts.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r",
                                             F.col("total").alias("n"), "score")
