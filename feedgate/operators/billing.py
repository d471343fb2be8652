"""Charges per calling number and bill month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.functions.columns import normalize_date


def monthly_bills(records: DataFrame, specs: DataFrame, number: str = "_c5", charge: str = "_c12", bill_date: str = "_c15",
                  currency: str = "_c23") -> DataFrame:
    """Calls and their exact total charge by calling number, bill month and currency.

    ``specs`` (system, feed, bill_date_pattern) says how each source writes its bill date. A month
    that cannot be read, a missing number and a missing currency are groups of their own, so every
    record is on some bill. A charge that is no plain decimal is counted, not added.
    """
    patterns = specs.select(F.concat_ws("_", "system", "feed").alias("source"), "bill_date_pattern")
    calls = records.join(patterns, "source", "left").select(
        F.nullif(F.trim(number), F.lit("")).alias("calling_number"),
        F.substring(normalize_date(bill_date, "bill_date_pattern"), 1, 6).alias("bill_month"), F.col(currency).alias("currency"),
        F.when(F.col(charge).rlike(r"^[0-9]{1,18}(\.[0-9]{1,6})?\z"), F.col(charge)).cast("decimal(24,6)").alias("charge"))
    return calls.groupBy("calling_number", "bill_month", "currency").agg(
        F.count(F.lit(1)).alias("n_calls"), F.count_if(F.col("charge").isNull()).alias("n_unpriced"),
        F.coalesce(F.sum("charge"), F.lit(0)).cast("decimal(38,6)").alias("total_charge"))
