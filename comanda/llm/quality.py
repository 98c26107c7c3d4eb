"""Quality scores by nearest-neighbour voting among labelled documents.

Texts are described by the words and word shapes they use, weighted by how few
texts have them, and projected on the main directions of the labelled sample
(latent semantic analysis). Every document is compared with every labelled
vector, block by block, and the nearest neighbours vote with their cosine
similarity as weight.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comanda.llm.labelled import labelled_texts

SAMPLE_PER_CLASS = 3_000
MAX_TERMS = 2_048
DIMENSIONS = 64
NEIGHBOURS = 25
GOOD_FROM = 0.7

# Documents compared with all labelled vectors at once.
_BLOCK = 512

_REPEAT = "word repeated at once"
_SYMBOLS = re.compile(r"[^\w\s]+")


def word_terms(word: str) -> tuple[str, str]:
    """The word without case and punctuation, and its shape.

    The shape tells capitals, digits and punctuation apart but not letters:
    "Hello," gives "Aa,", "STOP!!" gives "A!!".
    """
    bare = _SYMBOLS.sub("", word)
    if bare.isupper() and len(bare) > 1:
        shape = "A"
    elif bare[:1].isupper():
        shape = "Aa"
    elif any(c.isdigit() for c in bare):
        shape = "9"
    else:
        shape = "a" if bare else ""
    tail = word[len(word.rstrip("".join(set(word) - set(bare)))):] if bare else word[:3]
    return "w:" + bare.lower(), "s:" + shape + tail[:3]


def text_terms(text: str) -> Counter:
    """How often each term occurs in ``text``."""
    words = text.split()
    counts: Counter = Counter()
    for word, n in Counter(words).items():
        for term in word_terms(word):
            counts[term] += n
    repeats = sum(a == b for a, b in pairwise(words))
    if repeats:
        counts[_REPEAT] = repeats
    return counts


@dataclass(frozen=True)
class QualityModel:
    """Term numbers and rarities, the projection, and the labelled vectors."""

    terms: dict[str, int]
    rarity: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def _describe(self, texts, known: dict[str, tuple[int, ...]]) -> np.ndarray:
        """One row per text: log counts of the terms times their rarity, length 1."""
        out = np.zeros((len(texts), len(self.terms)), dtype=np.float32)
        for i, text in enumerate(texts):
            words = (text or "").split()
            ids: list[int] = []
            for word in words:
                at = known.get(word)
                if at is None:
                    if len(known) > 500_000:
                        known.clear()
                    at = known[word] = tuple(self.terms[t] for t in word_terms(word) if t in self.terms)
                ids += at
            if ids:
                out[i] = np.bincount(ids, minlength=len(self.terms))
            if _REPEAT in self.terms:
                out[i, self.terms[_REPEAT]] = sum(a == b for a, b in pairwise(words))
        return _unit(np.log1p(out) * self.rarity)

    def score(self, texts, known: dict) -> np.ndarray:
        """Share of good labels among the nearest labelled texts, by similarity."""
        if not len(self.vectors):
            return np.full(len(texts), 0.5)
        near = min(NEIGHBOURS, len(self.vectors))
        scores = np.zeros(len(texts))
        for start in range(0, len(texts), _BLOCK):
            rows = _unit(self._describe(texts[start:start + _BLOCK], known) @ self.projection)
            cosine = rows @ self.vectors.T
            last = -np.partition(-cosine, near - 1, axis=1)[:, near - 1:near]
            # Neighbours as near as the last one vote as well.
            weight = np.where(cosine >= last - 1e-6, np.clip(cosine, 1e-6, None), 0.0)
            scores[start:start + len(rows)] = np.where(
                rows.any(axis=1), weight @ self.labels / weight.sum(1), self.labels.mean())
        return np.clip(scores, 0.0, 1.0)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _main_directions(rows: np.ndarray, k: int) -> np.ndarray:
    """The first ``k`` right singular vectors, by randomised subspace iteration."""
    k = max(1, min(k, *rows.shape))
    basis = np.random.default_rng(7).standard_normal((rows.shape[1], min(k + 10, rows.shape[1])))
    basis = basis.astype(np.float32)
    for _ in range(6):
        basis, _ = np.linalg.qr(rows.T @ (rows @ basis))
    _, _, turn = np.linalg.svd(rows @ basis, full_matrices=False)
    return np.ascontiguousarray((basis @ turn.T)[:, :k])


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality",
                per_class: int = SAMPLE_PER_CLASS, max_terms: int = MAX_TERMS,
                dimensions: int = DIMENSIONS) -> QualityModel:
    """Describe at most about ``per_class`` labelled documents of each class.

    Without any labelled text every document scores 0.5.
    """
    sample = labelled_texts(documents, labels, label, per_class)

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def terms_of(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(text_terms(t)) for t in texts])

    seen = (sample.select(F.explode(terms_of("text")).alias("term")).groupBy("term").count()
            .orderBy(F.desc("count"), "term").limit(max_terms).collect())
    terms = {r["term"]: i for i, r in enumerate(seen)}
    n = sample.count()
    rarity = np.log((1 + n) / (1 + np.array([r["count"] for r in seen], dtype=np.float32))) + 1
    blank = QualityModel(terms, rarity.astype(np.float32), np.zeros((len(terms), 1), np.float32),
                         np.zeros((0, 1), np.float32), np.zeros(0))
    if not n or not terms:
        return blank

    @F.pandas_udf(T.BinaryType())
    def described(texts: pd.Series) -> pd.Series:
        return pd.Series([r.astype(np.float16).tobytes() for r in blank._describe(list(texts), {})])

    got = sorted((r["label"], bytes(r["v"])) for r in
                 sample.select("label", described("text").alias("v")).collect())
    rows = np.stack([np.frombuffer(v, dtype=np.float16) for _, v in got]).astype(np.float32)
    projection = _main_directions(rows, dimensions)
    return QualityModel(terms, blank.rarity, projection, _unit(rows @ projection),
                        np.array([float(y) for y, _ in got]))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` with ``quality_score``, 0 to 1.

    Every row is scored over its whole text. NULL, empty and other texts without
    a known term have no neighbours and get the sample's share of good labels.
    All labelled texts as near as the last neighbour vote, so ties don't matter. Other columns pass through; a column already named
    ``quality_score`` is replaced.
    """
    arrays = documents.sparkSession.sparkContext.broadcast(
        (model.terms, model.rarity, model.projection, model.vectors, model.labels))

    @F.pandas_udf(T.DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        shared, known = QualityModel(*arrays.value), {}
        for texts in batches:
            yield pd.Series(shared.score(list(texts), known), dtype="float64")

    return documents.withColumn("quality_score", score("text"))
