"""Users who order: distinct counts over any range of days.

One sketch per day summarises who ordered. Sketches merge, so any range of days
is answered from them without reading an order again. With 2^14 registers an
estimate is off by less than one percent in two of three cases.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_BITS = 14


def daily_users(fact: DataFrame) -> DataFrame:
    """A mergeable summary of the users of each day: ``fecha`` and ``usuarios``."""
    return fact.groupBy(F.col("fecha").cast("date").alias("fecha")).agg(
        F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("usuarios"))


def users_between(summaries: DataFrame, first: dt.date, last: dt.date) -> int:
    """About how many users ordered from ``first`` to ``last``, both included."""
    merged = summaries.where(F.col("fecha").between(F.lit(first), F.lit(last))).agg(
        F.hll_sketch_estimate(F.hll_union_agg("usuarios")))
    return merged.first()[0] or 0


def active_users(summaries: DataFrame, days: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """About how many users ordered in the last ``days`` days, for every day with orders."""
    # A day's summary also belongs to the windows that end up to max(days) - 1 days later.
    spread = summaries.select("usuarios", F.posexplode(F.sequence("fecha", F.date_add("fecha", max(days) - 1)))
                              .alias("age", "fecha"))
    return spread.groupBy("fecha").agg(F.min("age").alias("newest"), *(
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("usuarios")))).alias(f"usuarios_{n}d")
        for n in days)).where("newest = 0").drop("newest")
