"""Estimates for reports where an exact answer costs more than it is worth at scale.

* Distinct keys per partition use HyperLogLog++ (``approx_count_distinct``) with a
  relative standard deviation of 0.5%: a fixed-size sketch per group, merged map-side.
* The share of batch rows already stored is measured on a per-source Bernoulli sample
  of the batch, sized so that each source contributes about ``sample_rows`` rows; small
  sources are taken whole, so the estimate is exact for them.
* Heavy calling numbers are found with counts combined map-side: one partial count per
  (task, number) crosses the shuffle, so a number on a third of the rows is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.functions.keys import match_columns, with_match_columns
from feedgate.operators.matching import flag_existing
from feedgate.spec import CDR_SPEC, FeedSpec

DISTINCT_RSD = 0.005
SAMPLE_ROWS_PER_SOURCE = 200_000
SAMPLE_SEED = 20260301


def approx_distinct_keys(stored: DataFrame, group: list[str], spec: FeedSpec = CDR_SPEC,
                         rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct (part_key, key fields) per ``group``, as keys_estimate."""
    keyed = with_match_columns(stored, spec)
    key = F.struct(F.col("part_key"), *[F.col(c) for c in match_columns(spec)])
    return keyed.groupBy(*group).agg(F.approx_count_distinct(key, rsd).cast("double").alias("keys_estimate"))


def sample_per_source(batch: DataFrame, sample_rows: int = SAMPLE_ROWS_PER_SOURCE,
                      seed: int = SAMPLE_SEED) -> DataFrame:
    """A Bernoulli sample with rate min(1, sample_rows / rows of the source) per source."""
    counts = batch.groupBy("source").agg(F.count(F.lit(1)).alias("_n"))
    rate = F.least(F.lit(1.0), F.lit(float(sample_rows)) / F.col("_n"))
    return (batch.join(counts.select("source", rate.alias("_rate")), "source")
            .where((F.col("_rate") >= 1.0) | (F.rand(seed) < F.col("_rate")))
            .drop("_rate"))


def approx_duplicate_share(batch: DataFrame, stored: DataFrame, spec: FeedSpec = CDR_SPEC,
                           sample_rows: int = SAMPLE_ROWS_PER_SOURCE) -> DataFrame:
    """Per source: estimated share of batch rows whose key is already stored."""
    flags = flag_existing(sample_per_source(batch, sample_rows), stored, spec)
    return flags.groupBy("source").agg(
        F.avg(F.col("is_duplicate").cast("double")).alias("share_estimate"))


def heavy_values(df: DataFrame, value: str, min_share: float) -> DataFrame:
    """Non-null values of ``value`` on at least ``min_share`` of all rows, with counts.

    The row total is one number, taken first; the threshold is then a constant.
    """
    total = df.count()
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    return (counts.where(F.col("_n") >= F.lit(min_share * total))
            .select(value, F.col("_n").cast("double").alias("rows_estimate")))
