"""Quality rules: a decision list learned from labelled text statistics.

Every text is reduced to a few statistics. Sequential covering then learns an ordered list of
rules for low quality: each rule is a conjunction of thresholds, grown condition by condition
on one part of the labelled texts and pruned on the other. The list becomes one ordered Spark
conditional expression. All counting is done by Spark aggregations; the driver sees one count
per statistic and bin.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.llm.expressions import bind, total, words
from feedgate.llm.tables import written

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _without(text: Column, signs: str) -> Column:
    return F.length(text) - F.length(F.translate(text, signs, ""))


def _repeat_words(w: Column) -> Column:
    """Words that lie in a 3-word window found twice or more."""
    def covered(places: Column) -> Column:
        return total(F.transform(places, lambda p, i: F.least(
            F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3))).cast("bigint")))

    def repeats(hashes: Column) -> Column:
        by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = bind(by_hash, lambda s: F.filter(s, lambda g, i: F.coalesce(
            g["h"] == F.get(s, i + 1)["h"], F.lit(False)) | F.coalesce(g["h"] == F.get(s, i - 1)["h"], F.lit(False))))
        return bind(F.sort_array(F.transform(twice, lambda g: g["i"])), covered)

    windows = F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.xxhash64(
        x, F.get(w, i + 1), F.get(w, i + 2)))
    return bind(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("bigint")).otherwise(
        repeats(h)))


def text_statistics(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row doc_id and counts of the whole text; a null text has none of anything.

    n_words, word_chars (code points in words), n_symbols, n_capitals, n_marks (exclamation
    marks), n_dup_lines (lines with a word that equal an earlier line) and n_repeat_words.
    """
    t = F.coalesce(F.col("text"), F.lit(""))
    # Exploding a one-element array keeps the words from being split again for each use.
    split = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                             F.explode(F.array(words(F.col(text)))).alias("words"))
    lines = F.filter(F.split(t, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r")) != "")
    return split.select(
        "doc_id", F.size("words").cast("bigint").alias("n_words"),
        total(F.transform("words", lambda w: F.length(w).cast("bigint"))).alias("word_chars"),
        _without(t, SYMBOLS).cast("bigint").alias("n_symbols"), _without(t, CAPITALS).cast("bigint").alias("n_capitals"),
        _without(t, "!").cast("bigint").alias("n_marks"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        _repeat_words(F.col("words")).alias("n_repeat_words"))


# What the rules may look at; each is a share, so long and short texts compare.
STATISTICS = {
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "capitals_per_char": "n_capitals / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "dup_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Condition:
    statistic: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(STATISTICS[self.statistic])
        return value >= self.threshold if self.at_least else value < self.threshold


def _all(conditions: list[Condition]) -> Column:
    out = F.lit(True)
    for c in conditions:
        out = out & c.column()
    return out


def learn_rules(labelled: DataFrame, bins: int = 24, max_rules: int = 8, max_conditions: int = 3,
                min_precision: float = 0.9, min_share: float = 0.002) -> list[list[Condition]]:
    """Rules for ``low`` = 1 from rows of statistics with columns low and doc_id.

    Thresholds are quantiles of the labelled texts. A rule is kept when at least
    ``min_precision`` of what it catches in the pruning part is low, and at least ``min_share``
    of all labelled texts. No rows, or rows of one label only, give no rules.
    """
    names = list(STATISTICS)
    grid = [i / bins for i in range(1, bins)]
    quantiles = labelled.agg(F.count("*").alias("n"), *[
        F.percentile_approx(F.expr(e), grid, 10_000).alias(n) for n, e in STATISTICS.items()]).first()
    if not quantiles["n"]:
        return []
    # Cuts lie midway between neighbouring values, so no text stands exactly on one.
    below = labelled.agg(*[F.max(F.when(F.expr(STATISTICS[n]) < v, F.expr(STATISTICS[n]))) for n in names for v in quantiles[n]]).first()
    pairs = zip([(n, v) for n in names for v in quantiles[n]], below)
    cuts = {n: set() for n in names}
    for (n, value), less in pairs:
        cuts[n] |= {(value + less) / 2} if less is not None else set()
    cuts = {n: sorted({1e-9, *own}) for n, own in cuts.items()}
    bin_of = [F.struct(F.lit(n).alias("statistic"), total(F.array(*[
        (F.expr(STATISTICS[n]) >= c).cast("bigint") for c in cuts[n]])).alias("bin")) for n in names]
    rows = labelled.withColumn("grow", F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0)
    binned = written(rows.withColumn("bins", F.array(*bin_of)), "labelled")

    def most_precise(equal: list[Condition], among: Column) -> Condition:
        """Of conditions that tell the growing part apart equally well, the best on the pruning part."""
        seen = binned.where("not grow").where(among).agg(*[
            f for c in equal for f in (F.sum(F.when(c.column(), F.col("low")).otherwise(0)), F.count(F.when(c.column(), 1)))]).first()
        scores = [((seen[2 * k] or 0) / max(1, seen[2 * k + 1]), seen[2 * k] or 0) for k in range(len(equal))]
        # Of a run of equally good cuts, the middle one.
        good = [c for c, s in zip(equal, scores) if s == max(scores)]
        same = [c for c in good if (c.statistic, c.at_least) == (good[0].statistic, good[0].at_least)]
        return same[len(same) // 2]

    rules: list[list[Condition]] = []
    left = F.lit(True)
    for _ in range(max_rules):
        rule: list[Condition] = []
        while len(rule) < max_conditions:
            counts = binned.where("grow").where(left & _all(rule)).select("low", F.inline("bins")).groupBy(
                "statistic", "bin").agg(F.sum("low").alias("low"), F.count("*").alias("n")).collect()
            of = {n: {r["bin"]: (r["low"], r["n"]) for r in counts if r["statistic"] == n} for n in names}
            low, n = map(sum, zip(*of[names[0]].values())) if counts else (0, 0)
            if not low or low == n:
                break
            best, gain = [], 1e-9
            for name in names:
                for k, cut in enumerate(cuts[name], 1):     # bin k and above: at least this cut
                    up = [v for b, v in of[name].items() if b >= k]
                    p, m = map(sum, zip(*up)) if up else (0, 0)
                    for at_least, (p, m) in ((True, (p, m)), (False, (low - p, n - m))):
                        g = p * (math.log2(p / m) - math.log2(low / n)) if p else 0.0
                        if g > gain + 1e-9:
                            best, gain = [], g
                        if g > gain - 1e-9:
                            best.append(Condition(name, at_least, cut))
            if not best:
                break
            rule.append(best[0] if len(best) == 1 else most_precise(best, left & _all(rule)))
        if not rule:
            break
        tests = [_all(rule[:k]) for k in range(1, len(rule) + 1)]
        seen = binned.where("not grow").where(left).agg(*[
            f for t in tests for f in (F.sum(F.when(t, F.col("low")).otherwise(0)), F.count(F.when(t, 1)))]).first()
        scores = [((seen[2 * k] or 0) / max(1, seen[2 * k + 1]), seen[2 * k] or 0, -k) for k in range(len(rule))]
        # The shortest conjunction whose precision holds; it catches most.
        good = [s for s in scores if s[0] >= min_precision and s[1] >= min_share * quantiles["n"] / 3]
        if not good:
            break
        keep = rule[:1 - max(good, key=lambda s: (s[1], s[2]))[2]]
        rules.append(keep)
        left = left & ~_all(keep)
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """The list as one ordered conditional: the number of the first rule that holds, from 1, else null."""
    out = F.lit(None).cast("int")
    for k, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(_all(rule), F.lit(k)).otherwise(out)
    return out


def judge_quality(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  quality: str = "quality") -> DataFrame:
    """Per row the statistics, base_failed, rule (of the learned list) and kept.

    Texts of fewer than 50 words, or with over half of their words in repeated windows, fail at
    once; the learned rules judge the rest. Labels are 0 for low quality; null labels and
    labels without a document teach nothing, and without labels only the base rules apply. Null and
    empty texts fail. Equal rows each give one.
    """
    counted = text_statistics(documents, doc_id, text).withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    counted = written(counted, "text-statistics")
    marks = labels.where(F.col(quality).isNotNull()).select(
        F.col(doc_id).alias("doc_id"), (F.col(quality) == 0).cast("bigint").alias("low"))
    rules = learn_rules(counted.where("not base_failed").join(marks, "doc_id"))
    return counted.withColumn("rule", verdict(rules)).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull())
