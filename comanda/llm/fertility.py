"""Quality rules from how a public tokenizer splits a text.

Clean prose gives few tokens per word, hardly any token that is a mere piece
of a character, and a wide mix of tokens. Each text is encoded with a published
vocabulary and rejected when one of these measures leaves the band for its
script. Plain text statistics that reject short and repetitive texts come with
them.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.llm.store import wide_rows

VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Published split pattern of the byte-level vocabularies.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

# Per script: characters per token from and to, largest share of tokens that
# are only part of a character, smallest entropy of the tokens in bits.
BANDS = {
    "latin": (2.0, 8.0, 0.15, 4.0),
    "greek": (0.6, 6.0, 0.60, 4.0),
    "cyrillic": (0.8, 7.0, 0.50, 4.0),
    "semitic": (0.5, 6.0, 0.70, 4.0),
    "indic": (0.3, 5.0, 0.90, 3.5),
    "cjk": (0.3, 4.0, 0.90, 4.0),
    "other": (0.3, 8.0, 0.95, 3.5),
}

# First code point of each range of letters, and its script.
_RANGES = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "other"),
    (0x0590, "semitic"), (0x0780, "other"), (0x0900, "indic"), (0x0E00, "other"),
    (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x2E80, "cjk"), (0xA000, "other"),
    (0xAC00, "cjk"), (0xD7B0, "other"), (0xF900, "cjk"), (0xFB00, "other"), (0x20000, "cjk"),
)

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

# The tokenizer gives up on about a million blanks in a row, so longer runs are
# cut here and their parts encoded one by one.
_LONG_BLANKS = re.compile(r"(\s{200000})")

_SPACES = (b" ", b"\t", b"\n", b"\x0b", b"\f", b"\r")
_SYMBOLS = (b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">")


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words inside a run of ``window`` words that the text holds twice or more."""
    if len(words) <= window:
        return 0
    ids = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).astype(np.uint64)
    runs = np.zeros(len(ids) - window + 1, dtype=np.uint64)
    for i in range(window):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + ids[i:i + len(runs)] + np.uint64(1)
    ordered = np.sort(runs)
    if not (ordered[1:] == ordered[:-1]).any():  # no repeats: true of most texts
        return 0
    ids = np.unique(np.array(words, dtype=object), return_inverse=True)[1].astype(np.uint64)
    span = 1
    while span < window:  # number the runs of twice the length: exact, unlike a hash
        step = min(span, window - span)
        pairs = ids[:-step] * np.uint64(len(words) + 1) + ids[step:]
        ids = np.unique(pairs, return_inverse=True)[1].astype(np.uint64)
        span += step
    again = np.bincount(ids.astype(np.int64))[ids.astype(np.int64)] > 1
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[:len(again)] += again
    edges[window:] -= again
    return int((np.cumsum(edges)[:-1] > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    if "\n" not in text:
        return 0
    lines = text.split("\n")
    if len(set(lines)) == len(lines):
        return 0
    seen = Counter(line for line in lines if line.encode().strip())
    return sum(seen.values()) - len(seen)


def script_of(text: str, n_bytes: int) -> str:
    """The script most letters belong to."""
    if n_bytes < 1.3 * len(text):
        return "latin"
    points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    starts = np.array([a for a, _ in _RANGES], dtype=np.uint32)
    found = np.bincount(np.searchsorted(starts, points[points > 0x40], side="right") - 1,
                        minlength=len(_RANGES))
    totals: Counter = Counter()
    for n, (_, script) in zip(found.tolist(), _RANGES):
        totals[script] += n
    return max(sorted(totals), key=totals.get)


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Ranks of a byte-level vocabulary in tiktoken's text format."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank)
                for token, rank in (line.split() for line in lines if line.strip())}


def _is_partial(token: bytes) -> bool:
    try:
        token.decode()
    except UnicodeDecodeError:
        return True
    return False


def measure_fertility(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``documents`` with a struct ``fertility`` of measures over each whole text.

    ``vocabulary`` is the path of a tiktoken rank file on the driver, by
    default the multilingual one in the folder that TOKENIZER_DIR names; its
    ranks are sent to the executors. NULL counts as an empty text: all counts
    are 0, and the token measures are NULL. Other columns pass through.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    ranks = documents.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                  "n_repeat_words long, script string, chars_per_token double, "
                  "partial_share double, token_entropy double")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import tiktoken

        encoder = tiktoken.Encoding("public", pat_str=SPLIT_PATTERN, special_tokens={},
                                    mergeable_ranks=ranks.value)
        partial = np.zeros(max(ranks.value.values()) + 1, dtype=bool)
        partial[[rank for token, rank in ranks.value.items() if _is_partial(token)]] = True

        def row(text):
            text = text or ""
            raw = text.encode()
            words = raw.split()
            counts = (len(words), len(text) - sum(map(raw.count, _SPACES)),
                      sum(map(raw.count, _SYMBOLS)), repeated_lines(text), repeated_words(words))
            parts = [text] if len(text) < 200_000 else _LONG_BLANKS.split(text)
            tokens = np.array([t for part in parts for t in encoder.encode_ordinary(part)], dtype=np.int32)
            if not len(tokens):
                return (*counts, "other", None, None, None)
            seen = np.unique(tokens, return_counts=True)[1]
            entropy = np.log2(len(tokens)) - (seen * np.log2(seen)).sum() / len(tokens)
            return (*counts, script_of(text, len(raw)), len(text) / len(tokens),
                    float(partial[tokens].mean()), max(0.0, float(entropy)))

        for texts in batches:
            yield pd.DataFrame([row(t) for t in texts], columns=[
                "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                "script", "chars_per_token", "partial_share", "token_entropy"])

    return wide_rows(documents).withColumn("fertility", measure("text"))


def fertility_verdict(measured: DataFrame, bands=BANDS) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``.

    A text fails the base rule with fewer than 20 words, or when more than 30%
    of its words repeat in long runs. It is kept if it passes that rule and its
    token measures lie in the band for its script.
    """
    f = F.col("fertility")
    failed = ((f.n_words < MIN_WORDS)
              | (100 * f.n_repeat_words > MAX_REPEATED_PERCENT * f.n_words))
    inside = F.lit(False)
    for script, (low, high, partial, entropy) in bands.items():
        inside = inside | ((f.script == script) & f.chars_per_token.between(low, high)
                           & (f.partial_share <= partial) & (f.token_entropy >= entropy))
    return (measured.withColumn("base_failed", failed)
            .withColumn("kept", ~failed & F.coalesce(inside, F.lit(False))))
