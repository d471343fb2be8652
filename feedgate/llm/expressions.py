"""Column expressions that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text, split at ASCII white space; none for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda s, x: s + x)


BLOCK = 256


def blocks(values: Column) -> Column:
    """An array cut into arrays of BLOCK values; one empty array for none."""
    return bind(values, lambda v: F.transform(
        F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.size(v) - 1) / BLOCK).cast("int"))),
        lambda k: F.slice(v, k * BLOCK + 1, F.lit(BLOCK))))


def running(values: Column, step: Callable[[Column, Column], Column]) -> Column:
    """For each bigint, what ``step`` (a sum or a maximum) makes of 0 and all values before it.

    Appending to an array copies it, so the values are walked in blocks and only the blocks'
    totals one by one.
    """
    zero = F.lit(0).cast("bigint")

    def walk(part: Column, first: Column) -> Column:
        start = F.struct(first.alias("at"), F.array().cast("array<bigint>").alias("out"))
        return F.aggregate(part, start, lambda s, v: F.struct(
            step(s["at"], v).alias("at"), F.concat(s["out"], F.array(s["at"])).alias("out")))["out"]

    return bind(blocks(values), lambda parts: bind(
        walk(F.transform(parts, lambda p: F.aggregate(p, zero, step)), zero),
        lambda firsts: F.flatten(F.transform(parts, lambda p, k: walk(p, F.get(firsts, k))))))
