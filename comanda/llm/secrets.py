"""Secrets in texts: known forms, and strings that look random.

Assignments to secret names, access keys and long hexadecimal strings are
found by their form. Any other long string is read through a sliding window:
the window's Shannon entropy follows from the counts of its characters, which
change by one character in and one out per step. Strings with a window over
the limit for their character class are secrets, unless the allow list knows
them. Long numbers count as well, as a numeric key looks no different. Random
letters of a single case are mostly not found: long words and names have about
the same entropy.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.llm.words import let

# Kind, pattern, group whose length counts, and its least length.
FORMS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)

CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"
WINDOW = 20

# Names made of words: runs of lower-case letters, capitals and short words.
# Random letters of mixed case soon have a single small letter between capitals.
_NAME = (r"^[a-z]?(?:(?:A[nst]|B[ey]|Do|Go|I[dfnost]|M[ey]|No|O[fknr]|So|To|U[ps]|We)(?![a-z])"
         r"|[A-Z]|[a-z]{2,}+)++$")

# Character class of a string, and the least entropy of a random window in
# bits per character. A string is of the first class that fits. Each limit but
# that of names is one that about nine in ten random strings of 20 characters,
# or more, reach.
CLASSES = (
    (r"^[0-9]+$", 2.6),
    (r"^[0-9a-fA-F]+$", 3.0),
    (_NAME, 4.1),
    (r"^[A-Za-z]+$", 3.6),
    (r"^[A-Z0-9]+$", 3.5),
    (r"^[a-z0-9]+$", 3.5),
    (r"", 3.8),
)

# Strings that look random but are public: UUIDs, the hashes of empty input,
# and the sample key of a cloud provider's manual.
ALLOWED = (
    r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
    r"^(d41d8cd98f00b204e9800998ecf8427e|da39a3ee5e6b4b0d3255bfef95601890afd80709)$",
    r"^e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855$",
    r"^wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY$",
)

# Alphabets and words of sample values. They are not random themselves, but say
# nothing about the rest of a string, such as the other parts of a path.
PLAIN = (r"(?i)abcdefgh(?:ij|jk)k?l?m?n?o?p?q?r?s?t?u?v?w?x?y?z?|0123456789"
         r"|example|placeholder|changeme")

# Kept apart from the search for places: most texts end at this cheap test.
_MAY_HOLD = {
    "assign": lambda text: (text.contains("=") | text.contains(":")) & text.rlike(
        r"(?i)[dnty][\"']?\x20*[:=]\x20*[\"']?[a-z0-9+/_.=-]{6}"),
    "access": lambda text: text.contains("AKIA"),
    "hex": lambda text: text.rlike(r"(?<![0-9a-f])[0-9a-f]{24}"),
}

_SPANS = "array<struct<start:bigint,end:bigint,body:string>>"


def pattern_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Start, end (exclusive, in code points) and ``group`` of every match, left to right."""
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("body"))

    def step(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.length(part["0"])
        end = start + F.length(part["1"])
        return F.when(part["1"].isNull(), seen).otherwise(F.struct(
            end.alias("at"), F.concat(seen["spans"], F.array(F.struct(
                start.alias("start"), end.alias("end"), part["2"].alias("body")))).alias("spans")))

    none = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(_SPANS).alias("spans"))
    plain = F.transform(parts, lambda p: F.struct(
        p["gap"].alias("0"), p["found"].alias("1"), p["body"].alias("2")))
    return F.aggregate(plain, none, step, lambda seen: seen["spans"])


def random_part(body: Column, limit: Column, window: int = WINDOW) -> Column:
    """Start and end, within ``body``, of the windows whose entropy reaches ``limit``.

    Covers the first to the last such window; both are NULL if there is none.
    ``body`` is ASCII text.
    """
    weight = [n * math.log2(n) if n else 0.0 for n in range(window + 2)]
    enters = F.array(*(F.lit(weight[n + 1] - weight[n]) for n in range(window + 1)))
    leaves = F.array(*(F.lit(weight[max(n - 1, 0)] - weight[n]) for n in range(window + 1)))

    def times(char: Column, text: Column) -> Column:
        return F.length(text) - F.length(F.replace(text, char, F.lit("")))

    def full(seen: Column) -> Column:
        return F.length(seen["recent"]) == window

    def judged(seen: Column) -> tuple[Column, Column]:
        """First start and last end of a high window, after the one that ends at ``n``."""
        high = full(seen) & (F.lit(math.log2(window)) - seen["total"] / window >= limit)
        return (F.coalesce(seen["first"], F.when(high, seen["n"] - window)).alias("first"),
                F.when(high, seen["n"]).otherwise(seen["last"]).alias("last"))

    def step(seen: Column, char: Column) -> Column:
        kept = F.when(full(seen), F.substring(seen["recent"], 2, window)).otherwise(seen["recent"])
        left = F.when(full(seen), leaves[times(F.left(seen["recent"], F.lit(1)), seen["recent"])]).otherwise(0.0)
        return F.struct((seen["n"] + 1).alias("n"), (seen["total"] + left + enters[times(char, kept)]).alias("total"),
                        F.concat(kept, char).alias("recent"), *judged(seen))

    start = F.struct(
        F.lit(0).alias("n"), F.lit(0.0).alias("total"), F.lit("").alias("recent"),
        F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"))
    return F.aggregate(F.split(body, ""), start, step, lambda seen: F.struct(*judged(seen)))


def _levelled(body: Column, plain: str) -> Column:
    """``body`` with one repeated character in place of every match of ``plain``."""
    parts = F.arrays_zip(F.split(body, plain, -1).alias("gap"),
                         F.regexp_extract_all(body, F.lit(plain), F.lit(0)).alias("found"))
    return F.array_join(F.transform(parts, lambda p: F.concat(
        p["gap"], F.coalesce(F.repeat(F.lit("~"), F.length(p["found"])), F.lit("")))), "")


def entropy_spans(text: Column, window: int = WINDOW, classes=CLASSES, allowed=ALLOWED,
                  plain: str = PLAIN) -> Column:
    """Spans of long strings with a window of high entropy that no ``allowed`` pattern knows.

    Matches of ``plain`` add no entropy to the windows they lie in.
    """
    def judged(span: Column) -> Column:
        limit = F.lit(classes[-1][1])
        for pattern, bits in reversed(classes[:-1]):
            limit = F.when(span["body"].rlike(pattern), bits).otherwise(limit)
        # The limit is looked up once, not for every window.
        part = let(limit, lambda bits: random_part(_levelled(span["body"], plain), bits, window))
        return let(part, lambda part: F.struct(
            (span["start"] + part["first"]).alias("start"), (span["start"] + part["last"]).alias("end"),
            span["body"].alias("body")))

    known = lambda span: F.array_contains(F.array(*(span["body"].rlike(p) for p in allowed)), True)
    strange = F.filter(pattern_spans(text, CANDIDATE), lambda span: ~known(span))
    return F.filter(F.transform(strange, judged), lambda span: span["start"].isNotNull())


def find_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``secrets``: start, rank, end and kind of each span, in order.

    Kinds are assign, access, hex and entropy; spans of different kinds may
    overlap. Ends are exclusive; positions count code points. NULL and empty
    texts hold none. A column already named ``secrets`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,kind:string>>")

    def ranked(spans: Column, rank: int, kind: str) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"),
            F.lit(kind).alias("kind")))

    def form_spans(pattern: str, group: int, least: int) -> Column:
        return F.filter(pattern_spans(body, pattern, group), lambda s: F.length(s["body"]) >= least)

    found = [F.when(_MAY_HOLD[kind](body), ranked(form_spans(pattern, group, least), rank, kind))
             .otherwise(none) for rank, (kind, pattern, group, least) in enumerate(FORMS)]
    found.append(F.when(body.rlike(CANDIDATE), ranked(
        entropy_spans(body), len(FORMS), "entropy")).otherwise(none))
    return documents.withColumn("secrets", F.sort_array(F.concat(*found)))
