"""Near-duplicate documents by a prefix join on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold.
Sets that are equal are one from the start. If the shingles of every set are put into one
global order, two similar sets must share a shingle within a short prefix. The order decides
how many dissimilar sets meet there, so it begins with the rarest shingles, counted exactly:
then nearly all prefixes hold only shingles that no other set has, whatever the number of
documents. To count few of them, the order begins with the shingles of the lowest hashes, of
which a set usually has about twice as many as its prefix needs; only these are counted.

Sets that meet are verified in steps, so that thousands of near copies do not give millions of
pairs. The first step compares all sets behind a shingle with one of them. What it links is one
component. As a large group may fall into several of these, further rounds compare every set with a
few sets of the largest components that it meets; one link joins two components, however many
sets they have. When rounds find few links, the last step compares the remaining sets with all others
behind the same shingle that lie in another component, so no link between components is lost. Two similar
sets share many shingles; they are compared behind the first that is among the rarest few of
both, and only if there is none behind each. A profile deals a set's shingles to some hundred
buckets and tells which hold an odd number. Every bucket in which two profiles differ has a
shingle that the sets do not share, which settles most chance meetings without their texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.llm.components import components
from feedgate.llm.tables import discard, written
from feedgate.llm.text import shingle_sets, signed, text_batches

PROFILE_BITS = 512
MEMBERS = 4             # sets of another component that a set is compared with in a round
WORTHWHILE = 0.2        # share of a round's comparisons that must find links for another round
RAREST = 12             # shingles of a set that are carried to settle where it meets another
SETS = "doc_id {id_type}, row_id bigint, n_shingles bigint, set_id bigint, spare int, profile array<bigint>"


def _set_id(content: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(content, digest_size=8).digest(), "little", signed=True)


def _counted(s: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The shingles of a sorted set that may be in its prefix, and how many of them are too many."""
    need = len(s) - -(-percent * len(s) // 100) + 1 if len(s) else 0
    low = np.uint64(min(2 * (100 - percent) * (1 << 64) // 100, (1 << 64) - 1))
    n = max(need, int(np.searchsorted(s, low)))
    return s[:n], n - need


def _describe_sets(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document its set's size, identity and profile, and how many counted shingles its prefix can spare."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            rows = []
            for s in shingle_sets(batch.column("text").to_pylist(), words):
                counts = np.bincount((s & np.uint64(PROFILE_BITS - 1)).astype(np.int64), minlength=PROFILE_BITS)
                profile = np.packbits((counts & 1).astype(np.uint8)).view("<i8")
                rows.append((len(s), _set_id(s.tobytes()), _counted(s, percent)[1], profile))
            n, sets, spare, profile = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_id"), pa.array(n, pa.int64()), pa.array(sets, pa.int64()),
                 pa.array(spare, pa.int32()), pa.array(profile, pa.list_(pa.int64()))],
                names=["doc_id", "row_id", "n_shingles", "set_id", "spare", "profile"])

    return documents.mapInArrow(describe, SETS.format(id_type=documents.schema["doc_id"].dataType.simpleString()))


def _shared_shingles(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """The counted shingles that several sets have: shingle, set_id and n_sets, the sets that have it."""
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, 1 << 20):
            sets = [s for s in shingle_sets(batch.column("text").to_pylist(), words) if len(s)]
            if sets:
                posted = [_counted(s, percent)[0] for s in sets]
                ids = np.repeat(np.array([_set_id(s.tobytes()) for s in sets], np.int64), [len(s) for s in posted])
                yield pa.RecordBatch.from_arrays([pa.array(signed(np.concatenate(posted))), pa.array(ids)],
                                                 names=["shingle", "set_id"])

    same = Window.partitionBy("shingle")
    posted = documents.select("text").mapInArrow(post, "shingle bigint, set_id bigint")
    several = posted.withColumns({"low": F.min("set_id").over(same), "high": F.max("set_id").over(same)}).where("low <> high")
    return several.select("shingle", "set_id").distinct().withColumn("n_sets", F.count("*").over(same))


def _may_link(n: Column, m: Column, p: Column, q: Column, percent: int) -> Column:
    """Whether two sets' sizes n, m and profiles p, q leave room for the similarity."""
    apart = F.lit(0)
    for k in range(PROFILE_BITS // 64):
        apart += F.bit_count(F.get(p, F.lit(k)).bitwiseXOR(F.get(q, F.lit(k))))
    return ((100 * n >= percent * m) & (100 * m >= percent * n)
            & ((100 + percent) * apart <= (100 - percent) * (n + m)))


def _verify(pairs: DataFrame, sets: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the written pairs (a, b) of sets whose similarity, counted exactly, is high enough."""
    needed = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    # Written first: if they are few, the texts of all others need not be moved.
    rows = written(needed.join(sets, "set_id").select("row_id", "set_id"), "compared-sets")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            found = [s.tobytes() for s in shingle_sets(batch.column("text").to_pylist(), words)]
            same = [_set_id(s) == k for s, k in zip(found, batch.column("set_id").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("set_id"), pa.array(found, pa.binary())],
                                             names=["set_id", "shingles"]).filter(pa.array(same, pa.bool_()))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                at = np.searchsorted(x, y)
                both = int((x[np.minimum(at, len(x) - 1)] == y).sum())
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    found = written(documents.join(rows, "row_id").mapInArrow(shingles, "set_id bigint, shingles binary"), "shingles")
    verified = written(pairs.join(found.select(F.col("set_id").alias("a"), F.col("shingles").alias("x")), "a")
                       .join(found.select(F.col("set_id").alias("b"), F.col("shingles").alias("y")), "b")
                       .mapInArrow(similar, "a bigint, b bigint"), "verified")
    discard(found, pairs, rows)
    return verified


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct()


def _near(pairs: DataFrame, prefixes: DataFrame, percent: int) -> DataFrame:
    """Those pairs (g, h) of sets whose sizes and profiles leave room for the similarity."""
    return pairs.join(prefixes.alias("x"), F.col("g") == F.col("x.set_id")).join(
        prefixes.alias("y"), F.col("h") == F.col("y.set_id")).where(_may_link(
            F.col("x.n"), F.col("y.n"), F.col("x.profile"), F.col("y.profile"), percent)).select(*pairs.columns)


def _spread(meetings: DataFrame, linked: DataFrame, seed: int = 0) -> DataFrame:
    """Sets behind shingles where several components meet: shingle, set_id, place (the set's component) and
    most, the largest component there: n, place and members, a few of its sets, which differ by ``seed``."""
    placed = meetings.select("shingle", "set_id").join(linked.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "shingle", "set_id", F.coalesce("component", "set_id").alias("place"))
    members = F.array(*[F.max(F.struct(F.xxhash64("set_id", F.lit(MEMBERS * seed + k)), "set_id")).getField("set_id")
                        for k in range(MEMBERS)])
    largest = placed.groupBy("shingle", "place").agg(F.count("*").alias("n"), members.alias("members")).groupBy("shingle").agg(
        F.max(F.struct("n", "place", "members")).alias("most"), F.count("*").alias("kinds")).where("kinds > 1")
    return placed.join(largest.select("shingle", "most"), "shingle")


def _to_largest(meetings: DataFrame, linked: DataFrame, prefixes: DataFrame, percent: int, seed: int) -> DataFrame:
    """Pairs (g, h): each set with a few similar enough ones of the largest other components that it meets."""
    met = _spread(meetings, linked, seed).where("place <> most.place").select(
        F.col("set_id").alias("g"), F.explode("most.members").alias("h"), F.col("most.n").alias("size"))
    near = _near(met.groupBy("g", "h").agg(F.max("size").alias("size")), prefixes, percent)
    best = F.slice(F.sort_array(F.collect_list(F.struct("size", "h")), asc=False), 1, MEMBERS)
    return near.groupBy("g").agg(best.alias("best")).select("g", F.explode("best.h").alias("h"))


def _joined(linked: DataFrame, links: DataFrame) -> DataFrame:
    return components(linked.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))


def jaccard_components(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3,
                       percent: int = 90) -> DataFrame:
    """Near-duplicate components: per row doc_id, n_shingles, component_id, row_id and component.

    ``component_id`` is the smallest id that links lead to, the row's own included; two rows
    link when 100 * intersection >= percent * union of their distinct ``words``-word shingles.
    A text of fewer words has one shingle, its whole sequence. A null or empty text, or one of
    white space only, has none and links with nothing. Letters A-Z count as a-z. Equal rows
    each give a row. A row with a null id keeps null unless it links with a row that has one.
    Other columns are not read. ``row_id`` is xxhash64 of the row's id and text. ``component`` names
    the component whatever the ids are, which may repeat; it is null without shingles.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = rows.withColumn("row_id", F.xxhash64("doc_id", "text"))
    texts = rows.select("row_id", "text")
    described = written(_describe_sets(rows, words, percent), "sets")
    sets = written(described.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("row_id").alias("row_id"), F.first("n_shingles").alias("n"), F.first("spare").alias("spare"),
        F.first("profile").alias("profile")), "distinct-sets")

    # A set's prefix without the shingles that no other set has, rarest first.
    shared = _shared_shingles(rows, words, percent).groupBy("set_id").agg(
        F.sort_array(F.collect_list(F.struct("n_sets", "shingle"))).alias("shared"))
    prefix = F.slice("shared", F.lit(1), F.greatest(F.size("shared") - F.col("spare"), F.lit(0)))
    prefixes = written(shared.join(sets, "set_id").where(F.size("shared") > F.col("spare")).select(
        "set_id", "n", "profile", prefix.alias("prefix")), "prefixes")
    postings = prefixes.select(
        F.explode("prefix.shingle").alias("shingle"), "set_id",
        F.aggregate("prefix.n_sets", F.lit(0).cast("bigint"), lambda total, n: total + n).alias("weight"))
    heads = postings.groupBy("shingle").agg(
        F.min("set_id").alias("low"), F.max("set_id").alias("high"), F.max(F.struct("weight", "set_id")).alias("head")
    ).where("low <> high").select("shingle", "head")
    meetings = written(postings.join(heads, "shingle").select("shingle", "set_id", "head"), "meetings")

    # Step 1: each set against the one that shares most of those it meets.
    to_head = meetings.where("set_id <> head.set_id").groupBy(F.col("set_id").alias("g")).agg(
        F.max("head").getField("set_id").alias("h"))
    pairs = written(_ordered(_near(to_head, prefixes, percent).toDF("a", "b")), "pairs")
    linked = components(_verify(pairs, sets, texts, words, percent))

    # Rounds that join components.
    n_pairs, n_links, seed = 1, 1, 0
    while n_links > WORTHWHILE * n_pairs:
        seed += 1
        pairs = written(_ordered(_to_largest(meetings, linked, prefixes, percent, seed).toDF("a", "b")), "pairs")
        n_pairs = pairs.count()
        links = _verify(pairs, sets, texts, words, percent)
        n_links = links.count()
        linked = _joined(linked, links) if n_links else linked

    # Last step: what still lies in different components behind one shingle.
    spread = written(_spread(meetings, linked).select("shingle", "set_id", "place", F.col("most.place").alias("most")).join(
        prefixes.select("set_id", "n", "profile", F.slice("prefix.shingle", 1, RAREST).alias("rarest")), "set_id"), "spread")
    discard(meetings, prefixes)
    first = F.get(F.array_intersect("l.rarest", "r.rarest"), F.lit(0))      # all sets have their shingles in one order
    meet = spread.where("place <> most").repartition("shingle").alias("l").join(
        spread.alias("r"), (F.col("l.shingle") == F.col("r.shingle")) & (F.col("l.place") != F.col("r.place")) & _may_link(
            F.col("l.n"), F.col("r.n"), F.col("l.profile"), F.col("r.profile"), percent)
        & (F.coalesce(first, F.col("l.shingle")) == F.col("l.shingle")))
    pairs = written(_ordered(meet.select(F.col("l.set_id").alias("a"), F.col("r.set_id").alias("b"))), "pairs")
    discard(spread)
    more = _verify(pairs, sets, texts, words, percent)
    discard(sets)
    linked = _joined(linked, more)

    # The smallest id of every component, and of every set that no link touches.
    ids = described.select("doc_id", "row_id", "n_shingles", "set_id").join(
        linked.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "doc_id", "row_id", "n_shingles", F.coalesce("component", "set_id").alias("component"))
    least = ids.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return ids.join(least, "component", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), "row_id",
        F.when(F.col("n_shingles") > 0, F.col("component")).alias("component"))
