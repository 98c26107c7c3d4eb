"""Language identification in two steps: the family, then the language.

Distant languages are easy to tell apart and close ones are not, so a text is
first assigned to a language family. Within the family, one linear support
vector machine per pair of languages casts a vote. All machines read the same
character n-grams of the text's words.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comanda.llm.labelled import thinned
from comanda.llm.store import stored, wide_rows

# Families of common languages; a language that is not listed is its own family.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
    "uralic": ("fi", "et", "hu"),
    "baltic": ("lt", "lv"),
    "turkic": ("tr", "az", "kk", "uz"),
    "indo-iranian": ("hi", "bn", "ur", "fa", "mr", "ne"),
}

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 1_500
NGRAM_BUCKETS = 4_096

_LETTERS = re.compile(r"[^\W\d_]+")


def ngram_counts(text: str, buckets: int) -> np.ndarray | None:
    """How often each hashed n-gram of one to three characters occurs in the text's words.

    Blanks stand for the words' ends, and no n-gram spans two words. None if
    the text has no letter. ``buckets`` is a power of two.
    """
    # Signs such as fractions and raised digits are no letters, though the pattern takes them.
    words = [w for w in (w if w.isalpha() else "".join(filter(str.isalpha, w))
                         for w in _LETTERS.findall(text.lower())) if w]
    if not words:
        return None
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), dtype=np.uint32)
    inner = codes != 0x20
    shift = np.uint32(33 - buckets.bit_length())
    hashed = codes * np.uint32(2_654_435_761)
    counts = np.bincount(hashed[inner] >> shift, minlength=buckets)
    hashed = (hashed[:-1] ^ codes[1:]) * np.uint32(2_246_822_519)
    counts += np.bincount(hashed[inner[1:] | inner[:-1]] >> shift, minlength=buckets)
    hashed = (hashed[:-1] ^ codes[2:]) * np.uint32(3_266_489_917)
    counts += np.bincount(hashed[inner[1:-1]] >> shift, minlength=buckets)
    return counts


@dataclass(frozen=True)
class PairwiseMachines:
    """One linear machine per pair of classes: weights in columns, then offsets."""

    classes: tuple[str, ...]
    weights: np.ndarray
    offsets: np.ndarray

    def votes(self, margins: np.ndarray) -> tuple[str, float]:
        """The class with most votes (ties: larger margins), and its mean certainty."""
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        sure = 1.0 / (1.0 + np.exp(-4.0 * np.clip(margins, -10, 10)))
        won, total = np.zeros(len(self.classes)), np.zeros(len(self.classes))
        for k, (a, b) in enumerate(combinations(range(len(self.classes)), 2)):
            won[a if margins[k] >= 0 else b] += 1
            total[a] += sure[k]
            total[b] += 1 - sure[k]
        best = max(range(len(self.classes)), key=lambda c: (won[c], total[c], -c))
        return self.classes[best], float(total[best] / (len(self.classes) - 1))


def _fit_machine(rows: np.ndarray, signs: np.ndarray, penalty: float = 1e-4, steps: int = 200):
    """Weights and offset of a linear SVM (squared hinge), by accelerated descent."""
    share = np.where(signs > 0, 0.5 / max((signs > 0).sum(), 1), 0.5 / max((signs < 0).sum(), 1))
    w = np.zeros(rows.shape[1] + 1, dtype=np.float32)
    ahead, pace = w.copy(), 1.0 / (4.0 + penalty)
    for step in range(steps):
        slack = np.maximum(0.0, 1.0 - signs * (rows @ ahead[:-1] + ahead[-1]))
        pull = (-2.0 * share * signs * slack).astype(np.float32)
        grad = np.r_[rows.T @ pull + penalty * ahead[:-1], pull.sum()].astype(np.float32)
        after = ahead - pace * grad
        ahead = after + step / (step + 3.0) * (after - w)
        w = after
    return w[:-1], float(w[-1])


def _fit_pairs(rows: np.ndarray, labels: np.ndarray) -> PairwiseMachines:
    classes = tuple(sorted(set(labels.tolist())))
    fitted = []
    for a, b in combinations(classes, 2):
        use = (labels == a) | (labels == b)
        fitted.append(_fit_machine(rows[use], np.where(labels[use] == a, 1.0, -1.0)))
    weights = np.array([w for w, _ in fitted], dtype=np.float32).T.reshape(rows.shape[1], len(fitted))
    return PairwiseMachines(classes, weights, np.array([b for _, b in fitted], dtype=np.float32))


@dataclass(frozen=True)
class LanguageModel:
    """Machines between families, and between the languages of each family."""

    scale: np.ndarray
    families: PairwiseMachines
    languages: dict[str, PairwiseMachines]

    def stacked(self) -> np.ndarray:
        """All machines' weights side by side, families first."""
        parts = [self.families.weights, *(self.languages[f].weights for f in self.families.classes)]
        return np.hstack(parts) * self.scale[:, None]

    def decide(self, means: np.ndarray | None) -> tuple[str, float]:
        """Language and certainty (0 to 1) from a text's mean machine outputs."""
        if means is None or not self.families.classes:
            return UNDETERMINED, 0.0
        k = self.families.weights.shape[1]
        family, sure = self.families.votes(means[:k] + self.families.offsets)
        for name in self.families.classes:
            machines = self.languages[name]
            if name == family:
                margins = means[k:k + machines.weights.shape[1]] + machines.offsets
                language, surer = machines.votes(margins)
                return language, min(1.0, sure * surer)
            k += machines.weights.shape[1]
        raise AssertionError("every family has its machines")


def fit_language(documents: DataFrame, lang: str = "lang", families=FAMILIES,
                 per_language: int = SAMPLE_PER_LANGUAGE,
                 buckets: int = NGRAM_BUCKETS) -> LanguageModel:
    """Fit on at most about ``per_language`` documents of each known language.

    Rows without text or language are not learned from. Without any labelled
    text every prediction is ``und``.
    """
    labelled = (wide_rows(documents).where(F.col("text").isNotNull() & F.col(lang).isNotNull())
                .select("doc_id", "text", F.col(lang).alias("label")))
    sample = stored(thinned(labelled, "label", "doc_id", per_language)
                    .select("text", "label").dropDuplicates(), "language-texts")

    @F.pandas_udf(T.BinaryType())
    def frequencies(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            counts = ngram_counts(text, buckets)
            out.append(None if counts is None
                       else (counts / counts.sum()).astype(np.float32).tobytes())
        return pd.Series(out, dtype=object)

    got = sorted((r["label"], bytes(r["v"])) for r in
                 sample.select("label", frequencies("text").alias("v")).where("v is not null").collect())
    if not got:
        none = PairwiseMachines((), np.zeros((buckets, 0), np.float32), np.zeros(0, np.float32))
        return LanguageModel(np.ones(buckets, np.float32), none, {})
    rows = np.stack([np.frombuffer(v, dtype=np.float32) for _, v in got])
    scale = (1.0 / np.sqrt(rows.mean(axis=0) + 1e-5)).astype(np.float32)
    scale /= np.sqrt(((rows * scale) ** 2).sum(axis=1).mean())
    rows = rows * scale
    labels = np.array([y for y, _ in got])
    family_of = {code: name for name, codes in families.items() for code in codes}
    names = np.array([family_of.get(y, y) for y in labels])
    return LanguageModel(scale, _fit_pairs(rows, names),
                         {f: _fit_pairs(rows[names == f], labels[names == f]) for f in sorted(set(names))})


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``lang_score``, read from whole texts.

    NULL texts and texts without a letter are ``und`` with score 0. Other
    columns pass through; columns already named so are replaced.
    """
    weights = documents.sparkSession.sparkContext.broadcast(model.stacked())

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        def one(text):
            counts = ngram_counts(text or "", len(weights.value))
            return model.decide(None if counts is None
                                else counts.astype(np.float32) @ weights.value / counts.sum())
        return pd.DataFrame([one(t) for t in texts], columns=["lang", "score"])

    found = documents.withColumn("_found", predict("text"))
    return (found.withColumn("lang_pred", F.col("_found.lang"))
            .withColumn("lang_score", F.col("_found.score")).drop("_found"))
