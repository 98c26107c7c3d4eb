"""Which tokens of one public tokenizer stand for which tokens of another.

Both tokenizers split the same bytes, so places where a token of each ends cut
a text into groups, and every token of a group is linked with every token of
the other tokenizer there. Most groups hold one token each with the same bytes.
An array that maps the first vocabulary to the second by bytes, made once, is
enough to know those; how many documents hold each is counted in a vector as
long as the vocabulary. Only the remaining pairs are counted by a shuffle.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comanda.llm.store import stored, wide_rows
from comanda.operators.joins import checked_broadcast

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"

# A pair of ids is one number: the first id, shifted, and the second.
_ID_BITS = 20

# Published split pattern of the byte-level vocabulary.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

# The quick encoder gives up on about a million blanks in a row, so longer
# texts go to the other one. Both find the same ids.
_LONG_TEXT = 500_000

_ALIGNED = ("n_a long, n_b long, n_groups long, n_links long, groups string, groups_sha256 string, "
            "same array<int>, same_n array<int>, pairs array<long>, pairs_n array<int>")


def byte_level_tokens(vocabulary: dict[str, int]) -> list[bytes]:
    """Bytes of each id of a byte-level vocabulary.

    Such a vocabulary writes printable bytes of Latin-1 as themselves, and the
    others, in order, as the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(0x100 + i): b for i, b in enumerate(sorted({*range(0x100)} - {*plain}))}
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        tokens[number] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    return tokens


def piece_tokens(processor) -> list[bytes]:
    """Bytes of each id of a piece vocabulary; its blank is U+2581."""
    def raw(i: int) -> bytes:
        piece = processor.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if processor.is_byte(i) else piece.replace("▁", " ").encode()

    return [raw(i) for i in range(processor.get_piece_size())]


def same_bytes(a: list[bytes], b: list[bytes], is_byte) -> np.ndarray:
    """The id in ``b`` with the bytes of each id in ``a``, or -1.

    Pieces come before single-byte ids, which are only used where no piece fits.
    """
    known: dict[bytes, int] = {}
    for i in sorted(range(len(b)), key=lambda i: (is_byte(i), i)):
        known.setdefault(b[i], i)
    return np.array([known.get(token, -1) if token else -1 for token in a], dtype=np.int64)


class Aligner:
    """Both tokenizers, and the arrays that describe their vocabularies."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        self.a_bytes = byte_level_tokens(self.a.get_vocab())
        # The vocabulary numbers its tokens in the order of their merges.
        special = self.a.get_added_tokens_decoder()
        self.quick_a = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, special_tokens={}, mergeable_ranks={
            token: i for i, token in enumerate(self.a_bytes) if i not in special})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b_bytes = piece_tokens(self.b)
        self.a_length, self.b_length = (np.array([len(t) for t in v]) for v in (self.a_bytes, self.b_bytes))
        self.same = same_bytes(self.a_bytes, self.b_bytes, self.b.is_byte)
        self.size = max(len(self.a_bytes), len(self.b_bytes))
        self.written = [f"{i}{end}" for end in ",|;" for i in range(self.size)]

    def encode(self, texts: list[str]) -> tuple[list, list]:
        """Ids of both tokenizers; none where either loses or changes a byte."""
        a = [self.quick_a.encode_ordinary(" " + t) if len(t) < _LONG_TEXT
             else self.a.encode(" " + t, add_special_tokens=False).ids for t in texts]
        b = self.b.encode(texts, num_threads=1)
        for i, text in enumerate(texts):
            raw = b" " + text.encode()
            if not text or any(b"".join(map(v.__getitem__, ids)) != raw
                               for v, ids in ((self.a_bytes, a[i]), (self.b_bytes, b[i]))):
                a[i], b[i] = [], []
        return a, b

    def align(self, texts: list[str], keep_groups: bool = False) -> list[tuple]:
        """One row of the aligned table per text; all texts are cut in one go."""
        a_ids, b_ids = self.encode(texts)
        a_count, b_count = (np.array([len(x) for x in ids], dtype=np.int64) for ids in (a_ids, b_ids))
        a, b = (np.concatenate([np.zeros(0, np.int64), *(np.array(x, np.int64) for x in ids if x)])
                for ids in (a_ids, b_ids))
        if not len(a):
            return [(0, 0, 0, 0, "" if keep_groups else None, "", [], [], [], [])] * len(texts)
        a_end, b_end = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        cuts = np.intersect1d(a_end, b_end, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_end), np.searchsorted(cuts, b_end)
        n_a, n_b = np.bincount(a_group, minlength=len(cuts)), np.bincount(b_group, minlength=len(cuts))
        # A text's last token ends its last group.
        filled = np.flatnonzero(a_count)
        last = a_group[np.cumsum(a_count)[filled] - 1]
        first = np.r_[0, last[:-1] + 1]
        text_of = np.repeat(filled, last - first + 1)
        n_groups, n_links = (np.bincount(text_of, weights=w, minlength=len(texts)).astype(np.int64)
                             for w in (None, n_a * n_b))

        places, counts = self._links(a, b, a_group, b_group, n_a, n_b, text_of)
        text, pair = places >> (2 * _ID_BITS), places & ((1 << 2 * _ID_BITS) - 1)
        a_id, b_id = pair >> _ID_BITS, pair & ((1 << _ID_BITS) - 1)
        known = self.same[a_id] == b_id
        edges = np.arange(len(texts) + 1)
        same_at, pair_at = (np.searchsorted(text[m], edges) for m in (known, ~known))
        same, same_n = a_id[known].astype(np.int32), counts[known].astype(np.int32)
        pairs, pairs_n = pair[~known], counts[~known].astype(np.int32)

        # Written as "a1,a2|b1;a3|b2,b3": each id with what follows it.
        order = np.empty(len(a) + len(b), dtype=np.int64)
        order[np.arange(len(a)) + np.r_[0, np.cumsum(n_b)][a_group]] = a + self.size * (
            np.r_[a_group[1:], -1] != a_group)
        order[np.arange(len(b)) + np.cumsum(n_a)[b_group]] = b + 2 * self.size * (
            np.r_[b_group[1:], -1] != b_group)
        begin = np.r_[0, np.cumsum(a_count + b_count)]
        rows = []
        for i in range(len(texts)):
            groups = "".join(map(self.written.__getitem__, order[begin[i]:begin[i + 1]].tolist()))[:-1]
            s, p = slice(same_at[i], same_at[i + 1]), slice(pair_at[i], pair_at[i + 1])
            rows.append((a_count[i], b_count[i], n_groups[i], n_links[i], groups if keep_groups else None,
                         hashlib.sha256(groups.encode()).hexdigest() if groups else "",
                         same[s], same_n[s], pairs[p], pairs_n[p]))
        return rows

    def _links(self, a, b, a_group, b_group, n_a, n_b, text_of) -> tuple[np.ndarray, np.ndarray]:
        """Distinct links of each text as (text, a, b) in one number, and how often each occurs."""
        head = a[np.r_[0, np.cumsum(n_a)[:-1]]]
        plain = (n_a == 1) & (n_b == 1) & (self.same[head] == b[np.r_[0, np.cumsum(n_b)[:-1]]])
        found = [(text_of[plain] << 2 * _ID_BITS) | (head[plain] << _ID_BITS) | self.same[head[plain]]]
        often = [np.ones(len(found[0]), np.int64)]

        # In other groups every distinct a meets every distinct b.
        (a_key, a_n), (b_key, b_n) = (
            np.unique((group[~plain[group]] << _ID_BITS) | ids[~plain[group]], return_counts=True)
            for group, ids in ((a_group, a), (b_group, b)))
        group, b_in = a_key >> _ID_BITS, b_key >> _ID_BITS
        start, stop = np.searchsorted(b_in, group), np.searchsorted(b_in, group, side="right")
        left = np.repeat(np.arange(len(a_key)), stop - start)
        right = np.arange(len(left)) - np.repeat(np.cumsum(stop - start) - (stop - start), stop - start) + start[left]
        mask = (1 << _ID_BITS) - 1
        found.append((text_of[group[left]] << 2 * _ID_BITS) | ((a_key[left] & mask) << _ID_BITS) | (b_key[right] & mask))
        often.append(a_n[left] * b_n[right])
        places, at = np.unique(np.concatenate(found), return_inverse=True)
        return places, np.bincount(at, weights=np.concatenate(often)).astype(np.int64)


def _documents_per_token(aligned: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each id of the first vocabulary linked with its equal."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            if len(batch):
                total += np.bincount(np.concatenate(batch["same"].to_list()).astype(np.int64), minlength=size)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"a": held, "documents": total[held]})

    counts = aligned.select("same").mapInPandas(count, "a long, documents long")
    out = np.zeros(size, np.int64)
    for row in counts.groupBy("a").agg(F.sum("documents").alias("n")).collect():
        out[row["a"]] = row["n"]
    return out


def align_tokenizers(documents: DataFrame, byte_level: str | None = None, pieces: str | None = None,
                     keep_groups: bool = False) -> DataFrame:
    """doc_id and the alignment of both tokenizers' tokens for every row of ``documents``.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` groups and ``n_links`` linked
    occurrences. ``count_sum`` adds up, over these links, how many documents
    hold the same pair of ids linked, and ``n_best`` counts the links whose pair
    is in as many documents as any pair of its first id. ``groups_sha256`` is a
    hash of the groups, written like ``a1,a2|b1;a3|b2,b3``; ``keep_groups`` adds
    them as ``groups``. NULL and empty texts, and texts that a tokenizer would
    change, have no tokens: numbers are 0 and the hash is empty. Repeated rows
    count as documents of their own.

    ``byte_level`` and ``pieces`` are paths on the driver, by default of the
    files in the folder that TOKENIZER_DIR names.
    """
    context = documents.sparkSession.sparkContext
    with open(byte_level or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL), encoding="utf-8") as f:
        first = f.read()
    with open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], PIECES), "rb") as f:
        second = f.read()
    models = context.broadcast((first, second))
    size = Aligner(first, second).size

    @F.pandas_udf(_ALIGNED)
    def align(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(*models.value)
        names = [c.split()[0] for c in _ALIGNED.split(", ")]
        for texts in batches:
            yield pd.DataFrame(aligner.align([t or "" for t in texts], keep_groups), columns=names)

    texts = wide_rows(documents.select("doc_id", "text"), 200)
    aligned = stored(texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", align("text").alias("t"))
                     .select("row", "doc_id", "t.*"), "aligned-tokens")

    same = _documents_per_token(aligned, size)
    counts = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(
        F.count("*").alias("documents")), "token-pairs")
    a_id = F.shiftright("pair", _ID_BITS)
    best = same.copy()
    for row in counts.groupBy(a_id.alias("a")).agg(F.max("documents").alias("n")).collect():
        best[row["a"]] = max(best[row["a"]], row["n"])
    vectors = context.broadcast((same, best))

    @F.pandas_udf(T.LongType())
    def most(pairs: pd.Series) -> pd.Series:
        return pd.Series(vectors.value[1][pairs.to_numpy() >> _ID_BITS])

    @F.pandas_udf("count_sum long, n_best long")
    def of_same(ids: pd.Series, often: pd.Series) -> pd.DataFrame:
        held, top = vectors.value
        return pd.DataFrame([((held[i] * n).sum(), n[held[i] == top[i]].sum()) for i, n in zip(ids, often)],
                            columns=["count_sum", "n_best"])

    ranked = checked_broadcast(counts.select("pair", "documents", (F.col("documents") == most("pair")).alias("best")))
    others = (aligned.select("row", F.explode(F.arrays_zip("pairs", "pairs_n")).alias("p"))
              .select("row", F.col("p.pairs").alias("pair"), F.col("p.pairs_n").cast("long").alias("n"))
              .join(ranked, "pair").groupBy("row")
              .agg(F.sum(F.col("n") * F.col("documents")).alias("sum"),
                   F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("top")))
    return aligned.withColumn("same", of_same("same", "same_n")).join(others, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("same.n_best") + F.coalesce("top", F.lit(0))).alias("n_best"),
        (F.col("same.count_sum") + F.coalesce("sum", F.lit(0))).alias("count_sum"),
        "groups_sha256", *(["groups"] if keep_groups else []))
