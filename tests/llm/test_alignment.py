"""Token alignment against a walk over both token lists."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from comanda.llm import alignment

ODD = [None, "", " ", "\n", "  a  b\n\n\tc", "x ▁ y", "é 漢字 😀 <|endoftext|><s>", "don't ½ I'LL", "ab" * 3_000 + " " * 3_000]


@pytest.fixture(scope="module")
def aligner():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, alignment.BYTE_LEVEL), encoding="utf-8") as a:
        with open(os.path.join(folder, alignment.PIECES), "rb") as b:
            return alignment.Aligner(a.read(), b.read())


def _groups(aligner, text):
    """Groups of token ids between common ends, or none where bytes differ."""
    raw = b" " + (text or "").encode()
    a = aligner.a.encode(" " + (text or ""), add_special_tokens=False).ids
    b = aligner.b.encode(text or "")
    if not text or any(b"".join(v[i] for i in ids) != raw
                       for v, ids in ((aligner.a_bytes, a), (aligner.b_bytes, b))):
        return []
    groups, left, right, gap = [], [], [], 0
    b = iter(b)
    for token in a:
        left.append(token)
        gap += len(aligner.a_bytes[token])
        while gap > 0 or (gap == 0 and not right):
            token = next(b)
            right.append(token)
            gap -= len(aligner.b_bytes[token])
        if gap == 0:
            groups.append((left, right))
            left, right = [], []
    return groups


def test_alignment_equals_brute_force(spark, aligner):
    rng = random.Random(2)
    words = ["the", "Haus", "été", "niño", "token", "izer", "\n", "  ", "12,5", "x=y;"]
    texts = ODD + [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)] * 2
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    got = alignment.align_tokenizers(documents.repartition(3), keep_groups=True).orderBy("doc_id").collect()

    cut = [_groups(aligner, t) for t in texts]
    links = [[(a, b) for left, right in groups for a in left for b in right] for groups in cut]
    held = Counter(pair for pairs in links for pair in set(pairs))
    top = {}
    for (a, _), n in held.items():
        top[a] = max(top.get(a, 0), n)
    for row, groups, pairs in zip(got, cut, links, strict=True):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert row.groups == written
        assert row.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if written else "")
        assert (row.n_a, row.n_b) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert (row.n_groups, row.n_links) == (len(groups), len(pairs))
        assert (row.n_best, row.count_sum) == (sum(held[p] == top[p[0]] for p in pairs), sum(held[p] for p in pairs))


def test_a_million_blanks_and_an_empty_table(spark, aligner):
    documents = spark.range(1).select(F.col("id").alias("doc_id"), F.lit(" " * 1_200_000).alias("text"))
    row = alignment.align_tokenizers(documents).first()
    assert row.n_a > 0 and row.n_groups > 0
    assert alignment.align_tokenizers(documents.limit(0)).count() == 0
