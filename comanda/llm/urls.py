"""URL allow and block lists, applied by a sorted sweep.

With its labels reversed (``example.net`` becomes ``net.example.``), a host and
all its subdomains share a prefix, so a rule covers one interval of the sorted
hosts. Hosts and rules are sorted together in ranges. The sweep through a range
keeps a stack of the rules whose interval is open; they are nested, so the top
of the stack is the most specific one.
"""

from __future__ import annotations

import string
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# About how many host keys are sampled to place the ranges' bounds.
_BOUNDS_SAMPLE = 4_096
_LAST = "\U0010ffff"
_URL = r"^(?s:.*?)://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")),
                       string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels in reverse order, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Verdicts for rows sorted by range, key and kind; rules come before the hosts they cover."""
    section, stack = None, []
    for rows in batches:
        found = []
        for at, key, is_url, row, host, path, verdict in rows.itertuples(index=False):
            if at != section:
                section, stack = at, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if not is_url:
                if not stack or stack[-1][0] != key:
                    stack.append((key, []))
                stack[-1][1].append((path, host, verdict))
                continue
            best = next(((h + p, v) for _, rules in reversed(stack)
                         for p, h, v in sorted(rules, key=lambda r: -len(r[0]))
                         if path.startswith(p)), (None, None))
            found.append((row, host, path, *best))
        yield pd.DataFrame(found, columns=["row", "host", "path", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """``key``, host, path, rule and verdict of every row of ``pages``.

    ``rules`` has host, path and verdict. A rule fits its host and all
    subdomains when the URL's path starts with the rule's path. The rule with
    the longest host wins, then the one with the longest path; of equal rules
    with different verdicts, the last in text order. URLs that no rule fits,
    also NULL ones, get ``default`` and no rule. Rows with a NULL or repeated
    ``key`` are judged like others.
    """
    # Keys travel as text: beside rows without one, whole numbers would become floating-point.
    parsed = pages.select(F.col(key).cast("string").alias("row"), url_host(F.col(url)).alias("host"),
                          url_path(F.col(url)).alias("path"))
    # The row's hash after the host lets a range bound fall inside a busy host.
    hosts = parsed.withColumn("key", F.concat(host_key(F.col("host")), F.lit(" "),
                                              F.lpad(F.hex(F.xxhash64("row", "path")), 16, "0")))
    ranges = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, _BOUNDS_SAMPLE / max(pages.count(), 1))
    drawn = F.pmod(F.xxhash64("key"), F.lit(1 << 40)) < int(share * (1 << 40))
    sample = sorted(r["key"] for r in hosts.where(drawn).select("key").collect())
    bounds = sorted({sample[len(sample) * i // ranges] for i in range(1, ranges)}) if sample else []

    @F.pandas_udf(T.IntegerType())
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(bounds, k) for k in keys], dtype="int32")

    ruled = (rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
             .withColumn("key", host_key(F.col("host"))))
    ruled = ruled.withColumn("range", F.explode(F.sequence(
        range_of("key"), range_of(F.concat("key", F.lit(_LAST))))))
    kind = pages.schema[key].dataType
    both = (hosts.select(range_of("key").alias("range"), "key", F.lit(True).alias("is_url"), "row",
                         "host", "path", F.lit(None).cast("string").alias("verdict"))
            .unionByName(ruled.select("range", "key", F.lit(False).alias("is_url"),
                                      F.lit(None).cast("string").alias("row"), "host", "path", "verdict")))
    ordered = both.repartition(ranges, "range").sortWithinPartitions("range", "key", "is_url")
    swept = ordered.mapInPandas(_sweep, "row string, host string, path string, rule string, verdict string")
    return swept.select(
        F.col("row").cast(kind).alias(key), "host", "path", "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"))
