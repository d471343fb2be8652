"""Personal data in texts: formats, and identifiers that only their context gives away.

Mail addresses, network addresses, card and phone numbers are found by their format. These
seed a bootstrapped extraction. A lexical pattern is the one to three words before or after a
value, as in ``mobile:`` or ``call me at``. Patterns and values form a graph; a pattern is
trusted as far as its values are known identifiers, a value as far as the patterns at its other
places are trusted, and a few rounds of this carry trust on to patterns that no format ever
met. At a trusted pattern, values that no format describes are personal data too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.llm.expressions import bind, blocks, running, total
from feedgate.llm.tables import written

KINDS = ("email", "ip", "card", "phone")
# A match begins where its signs begin, so long runs of signs are read once; possessive
# repeats (++) keep nothing to go back to.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
HINTS = {"email": "@", "phone": "+"}
# A number goes on over further groups of digits, as in (555) 123-4567.
MORE_DIGITS = r"(?:(?<=[0-9)]) (?:- )?[(]?[0-9]++(?:[().-]++[0-9]++)*+[)]?+(?![\p{L}\p{N}_]))*+"
# A value begins after white space or a sign that sets it off, has a digit or @, and ends in a letter, a digit or a bracket.
VALUE = (r"""(?<![^\s,;:=#"'<>])(?=(?:\p{L}++://)?[^\s,;:=#"'<>0-9@]*+[0-9@])[^\s,;"'<>]*[\p{L}\p{N})]""" + MORE_DIGITS)
CONTEXT_CHARS = 200
SPAN = "array<struct<kind: string, start: bigint, end: bigint>>"


def _matches(text: Column, pattern: str) -> Column:
    """All matches as (value, start), counted in code points from 0."""
    def place(gaps: Column, hits: Column) -> Column:
        sizes = F.transform(hits, lambda h, i: (F.length(F.get(gaps, i)) + F.length(h)).cast("bigint"))
        return bind(running(sizes, lambda a, b: a + b), lambda begins: F.transform(hits, lambda h, i: F.struct(
            h.alias("value"), (F.get(begins, i) + F.length(F.get(gaps, i))).alias("start"))))
    return bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda hits: F.when(
        F.size(hits) > 0, bind(F.split(text, pattern), lambda gaps: place(gaps, hits))).otherwise(
        F.array().cast("array<struct<value: string, start: bigint>>")))


def _luhn(digits: Column) -> Column:
    padded = F.lpad(digits, 20, "0")
    single = F.transform(F.sequence(F.lit(2), F.lit(20), F.lit(2)), lambda i: F.substr(padded, i, F.lit(1)).cast("int"))
    double = F.transform(F.sequence(F.lit(1), F.lit(19), F.lit(2)), lambda i: 2 * F.substr(padded, i, F.lit(1)).cast("int"))
    return (total(F.transform(single, lambda d: d.cast("bigint")))
            + total(F.transform(double, lambda d: (d - F.when(d > 9, 9).otherwise(0)).cast("bigint")))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return value.rlike(rf"^{part}\.{part}\.{part}\.{part}$")
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def _spans_of(kind: str, text: Column) -> Column:
    hint = text.contains(HINTS[kind]) if kind in HINTS else text.rlike("[0-9]")
    valid = F.filter(_matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
    spans = F.transform(valid, lambda m: F.struct(
        F.lit(kind).alias("kind"), m["start"].alias("start"), (m["start"] + F.length(m["value"])).alias("end")))
    return F.when(hint, spans.cast(SPAN)).otherwise(F.array().cast(SPAN))


def known_formats(text: Column) -> Column:
    """Spans of the four formats by kind and start; matches that fail a check are dropped."""
    return F.concat(*(_spans_of(kind, text) for kind in KINDS))


def _patterns(before: Column, after: Column) -> Column:
    """(rank, pattern) for the one to three words on each side of a value, as hashes.

    Labels, which end in : = or #, rank highest, then longer patterns, then those before the value.
    """
    def words_in(text: Column) -> Column:
        plain = F.regexp_replace(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}:=#]+", " "), " ?[:=#][ :=#]*", ": ")
        return F.filter(F.split(plain, " "), lambda w: w != "")

    def sides(left: Column, right: Column) -> Column:
        label = F.when(F.element_at(F.concat(F.array(F.lit("")), left), -1).endswith(":"), 6).otherwise(0)
        ways = [F.when(F.size(w) >= k, F.struct(
            (rank + 2 * k).cast("int").alias("rank"),
            F.xxhash64(F.lit(side), F.array_join(F.slice(w, -k if side else 1, k), " ")).alias("pattern")))
            for side, w, rank in ((1, left, label + 1), (0, right, F.lit(0))) for k in (1, 2, 3)]
        return F.filter(F.array(*ways), lambda way: way.isNotNull())

    return bind(words_in(before), lambda left: bind(words_in(after), lambda right: sides(left, right)))


def _values_in_context(documents: DataFrame, min_digits: int) -> DataFrame:
    """One row per value in a text: its place, its known format if any, and the patterns around it."""
    def with_context(hits: Column, gaps: Column) -> Column:
        return F.transform(hits, lambda h, i: F.struct(
            h["value"].alias("value"), h["start"].alias("start"),
            F.get(gaps, i)["tail"].alias("before"), F.get(gaps, i + 1)["head"].alias("after")))

    some = documents.where(F.col("text").rlike("[0-9@]")).withColumn("hits", _matches(F.col("text"), VALUE))
    gaps = F.transform(F.split("text", VALUE), lambda g: F.struct(
        F.substring(g, -CONTEXT_CHARS, CONTEXT_CHARS).alias("tail"), F.substring(g, 1, CONTEXT_CHARS).alias("head")))
    rows = some.where(F.size("hits") > 0).select("doc_id", "text_hash", F.inline(bind(gaps, lambda g: with_context(F.col("hits"), g))))
    rows = rows.withColumn("kind", F.get(known_formats(F.col("value")), F.lit(0))["kind"])
    digits = F.length(F.regexp_replace("value", "[^0-9]", ""))
    rows = rows.where(F.col("kind").isNotNull() | (digits >= min_digits))
    item = F.xxhash64(F.regexp_replace(F.lower("value"), r"[^\p{L}\p{N}@]", ""))
    return rows.select("doc_id", "text_hash", "start", (F.col("start") + F.length("value")).alias("end"), "kind",
                       item.alias("item"), _patterns(F.col("before"), F.col("after")).alias("patterns")).withColumn(
        "place", F.xxhash64("item", "patterns"))


def discover_identifiers(documents: DataFrame, rounds: int = 3, min_values: int = 3, min_score: float = 0.6,
                         min_digits: int = 4) -> DataFrame:
    """(doc_id, text_hash, found) with the spans that only trusted patterns give away.

    Patterns with fewer than ``min_values`` different values say nothing. Of the others around
    a value, the one of the highest rank decides.
    """
    mentions = written(_values_in_context(documents, min_digits), "values")
    uses = written(mentions.groupBy("place", "item", "patterns").agg(F.max("kind").alias("kind")).select(
        "place", "item", "kind", F.inline("patterns")), "value-graph")
    patterns = written(uses.groupBy("pattern", "item").agg(F.max("kind").alias("kind")).groupBy("pattern").agg(
        F.count("*").alias("n"), F.count("kind").alias("seeds"), F.mode("kind", True).alias("guess")).where(
        F.col("n") >= min_values), "patterns")
    unknown = written(uses.where("kind is null").join(patterns.select("pattern"), "pattern"), "unknown-values")

    def decided(trust: DataFrame) -> DataFrame:
        return unknown.join(trust, "pattern").groupBy("place", "item").agg(
            F.max(F.struct("rank", "trust", "known", "guess")).alias("best"), F.collect_set("pattern").alias("around"))

    trust = patterns.select("pattern", (F.col("seeds") / F.col("n")).alias("trust"), F.col("seeds").alias("known"), "guess")
    for _ in range(rounds - 1):
        places = decided(trust)
        everywhere = places.groupBy("item").agg(F.sum("best.trust").alias("all_trust"), F.count("*").alias("all_places"),
                                                F.max(F.struct("best.trust", "best.guess")).alias("top"))
        here = places.select("item", "best.trust", F.explode("around").alias("pattern")).groupBy("pattern", "item").agg(
            F.sum("trust").alias("own_trust"), F.count("*").alias("own_places"))
        # A pattern learns of a value from the places where the pattern itself does not stand.
        elsewhere = here.join(everywhere, "item").where("all_places > own_places").withColumn(
            "score", (F.col("all_trust") - F.col("own_trust")) / (F.col("all_places") - F.col("own_places")))
        raised = elsewhere.groupBy("pattern").agg(
            F.sum("score").alias("more"), F.count_if(F.col("score") >= min_score).alias("also"),
            F.max(F.struct("score", "top.guess"))["guess"].alias("their_guess"))
        trust = written(patterns.join(raised, "pattern", "left").select(
            "pattern", ((F.col("seeds") + F.coalesce("more", F.lit(0.0))) / F.col("n")).alias("trust"),
            (F.col("seeds") + F.coalesce("also", F.lit(0))).alias("known"), F.coalesce("guess", "their_guess").alias("guess")), "trust")
    personal = decided(trust).where((F.col("best.trust") >= min_score) & (F.col("best.known") >= min_values)).select(
        "place", F.col("best.guess").alias("guess"))
    return mentions.where("kind is null").join(personal, "place").groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.collect_set(F.struct(F.col("guess").alias("kind"), "start", "end"))).alias("found"))


def find_personal_data(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All columns of ``documents``, then known and found: arrays of (kind, start, end).

    ``known`` has what the formats describe, by kind and start, and ``found`` what trusted patterns
    add. Positions count code points from 0, the end exclusive. Spans of different kinds may
    overlap. Null and empty texts have empty arrays; equal rows are treated alike. The columns
    known and found replace any of those names.
    """
    source = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    extra = discover_identifiers(source).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"),
                                                F.col("found").alias("_found"))
    rest = [c for c in documents.columns if c not in ("known", "found")]
    # The row travels in one column, so no name of its own can clash.
    keyed = documents.select(F.struct(*rest).alias("row"), F.col(doc_id).alias("id"), F.col(text).alias("text"),
                             F.xxhash64(text).alias("hash"))
    joined = keyed.join(extra, F.col("id").eqNullSafe(F.col("_id")) & (F.col("hash") == F.col("_hash")), "left")
    return joined.select("row.*", known_formats(F.coalesce("text", F.lit(""))).alias("known"),
                         F.coalesce("_found", F.array().cast(SPAN)).alias("found"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlaps count once."""
    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                                  s["kind"].alias("kind"))))

    def cut(ordered: Column) -> Column:
        reached = running(F.transform(ordered, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
        return bind(reached, lambda ends: F.filter(F.transform(ordered, lambda s, i: F.struct(
            F.get(ends, i).alias("at"), s["start"].alias("start"), s["kind"].alias("kind"))), lambda s: s["start"] >= s["at"]))

    def part(source: Column, begin: Column, n: Column) -> Column:
        return F.substr(source, (begin + 1).cast("int"), n.cast("int"))

    def replaced(block: Column) -> Column:
        """The text of a block of spans, taken out of the whole once."""
        begin, end = F.get(block, F.lit(0))["at"], F.element_at(block, -1)["start"]
        return bind(part(text, begin, end - begin), lambda own: F.array_join(F.transform(block, lambda s: F.concat(
            part(own, s["at"] - begin, s["start"] - s["at"]), F.lit("<"), s["kind"], F.lit(">"))), ""))

    rest = part(text, F.array_max(F.transform(spans, lambda s: s["end"])), F.length(text))
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(
        F.array_join(F.transform(blocks(bind(in_order, cut)), replaced), ""), rest))
