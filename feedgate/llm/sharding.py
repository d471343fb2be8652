"""Even shards by sampled splitters.

Documents are put in one order, equal texts side by side. A sample that takes large documents
more often gives quantiles of that order as splitters, and the splitters cut it into many
ranges. A range that turned out too full is cut again with splitters sampled inside it. The
exact sizes of the ranges then tell every document how many bytes lie before it, so shards of
equal size can begin at any document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.llm.expressions import bind
from feedgate.llm.tables import written


def _range_of(key: Column, splitters: list[int]) -> Column:
    """How many splitters are not above the key, by binary search."""
    if not splitters:
        return F.lit(0)
    steps = [1 << b for b in range(len(splitters).bit_length() - 1, -1, -1)]
    return bind(F.array(*map(F.lit, splitters)), lambda s: F.aggregate(
        F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
            F.coalesce(F.get(s, at + step - 1) <= key, F.lit(False)), at + step).otherwise(at)))


def _splitters(rows: DataFrame, n_bytes: int, pieces: int, per_piece: int, salt: int) -> list[int]:
    """``pieces`` - 1 quantiles of the key by size, from about ``per_piece`` samples for each piece."""
    step = max(1, n_bytes // (pieces * per_piece))
    # A document is drawn with a chance of its size over the step, several times if larger.
    draws = F.floor((F.col("size") + F.pmod(F.xxhash64("key", F.lit(salt)), F.lit(step))) / step).cast("bigint")
    drawn = rows.select("key", draws.alias("n")).where("n > 0").groupBy("key").agg(F.sum("n").alias("n")).collect()
    total, seen, out = sum(r["n"] for r in drawn), 0, []
    for r in sorted(drawn, key=lambda r: r["key"]):
        if seen * pieces // total != (seen + r["n"]) * pieces // total and seen:
            out.append(r["key"])
        seen += r["n"]
    return out


def shard_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shards: int = 16,
                    ranges_per_shard: int = 8, samples_per_range: int = 50, max_recuts: int = 4) -> DataFrame:
    """Assigns every row to one of ``shards`` shards of nearly equal bytes.

    Returns doc_id, size (UTF-8 bytes and 1; null texts have 1), text_crc32 (0 for a null
    text), shard, from 0, and slot, the row's place in its shard, from 0 without gaps. A shard
    differs from an even share by one document at most. Equal texts lie side by side, in one
    shard as far as they fit. More ranges only make the tasks smaller. Rows equal in id and text
    are ordered arbitrarily among themselves.
    """
    t = F.col(text).cast("binary")
    text_part = F.shiftleft(F.shiftright(F.xxhash64(text), 32), 32)
    rows = written(documents.select(
        F.col(doc_id).alias("doc_id"), (F.coalesce(F.octet_length(t), F.lit(0)).cast("bigint") + 1).alias("size"),
        F.coalesce(F.crc32(t), F.lit(0).cast("bigint")).alias("text_crc32"),
        text_part.bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit(0xFFFFFFFF))).alias("key")), "sizes")
    n_bytes = rows.agg(F.sum("size")).first()[0] or 0
    pieces = shards * ranges_per_shard
    splitters = _splitters(rows, n_bytes, pieces, samples_per_range, 0) if n_bytes else []
    for salt in range(1, max_recuts + 1):
        sizes = rows.groupBy(_range_of(F.col("key"), splitters).alias("range")).agg(
            F.sum("size").alias("n"), F.count("*").alias("rows"), F.min("key").alias("low"), F.max("key").alias("high"),
            ).orderBy("range").collect()
        full = [r for r in sizes if r["n"] * pieces > 2 * n_bytes and r["low"] < r["high"]]
        if not full or salt == max_recuts:
            break
        inside = rows.where(_range_of(F.col("key"), splitters).isin([r["range"] for r in full]))
        inner = _splitters(inside, sum(r["n"] for r in full), 4 * len(full), samples_per_range, salt)
        if set(inner) <= set(splitters):
            break
        splitters = sorted({*splitters, *inner})

    before, bytes_before, rows_before = 0, [], []
    at = 0
    starts = {r["range"]: r for r in sizes} if n_bytes else {}
    for k in range(len(splitters) + 1):
        bytes_before.append(before)
        rows_before.append(at)
        if k in starts:
            before, at = before + starts[k]["n"], at + starts[k]["rows"]

    ranged = rows.withColumn("range", _range_of(F.col("key"), splitters))
    order = "PARTITION BY range ORDER BY key, doc_id, text_crc32"
    placed = ranged.select(
        "doc_id", "size", "text_crc32",
        (F.get(F.array(*map(F.lit, bytes_before)).cast("array<bigint>"), F.col("range"))
         + F.expr(f"sum(size) OVER ({order} ROWS UNBOUNDED PRECEDING)")).alias("end"),
        (F.get(F.array(*map(F.lit, rows_before)).cast("array<bigint>"), F.col("range"))
         + F.expr(f"row_number() OVER ({order})") - 1).alias("place"))
    # A document lies where its middle falls.
    middle = F.expr("2 * end - size").cast("decimal(38,0)")
    placed = written(placed.select("doc_id", "size", "text_crc32", "place", F.least(
        F.floor(middle * shards / (2 * max(1, n_bytes))), F.lit(shards - 1)).cast("int").alias("shard")), "placed")
    first = {r["shard"]: r["place"] for r in placed.groupBy("shard").agg(F.min("place").alias("place")).collect()}
    starts_at = F.array(*[F.lit(first.get(s, 0)).cast("bigint") for s in range(shards)])
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("place") - F.get(starts_at, F.col("shard"))).alias("slot"))
