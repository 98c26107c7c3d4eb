"""Toxicity scores from a counterfactually regularised classifier.

A logistic model over the words and word beginnings in a text is fitted on labelled
documents. Plain training lets a group's name ("women", "muslims") pick up
toxic weight because insults often come with one. Here each labelled sentence
that names a group is paired with the same sentence naming another group, and
the loss adds the squared change in score between the two, so neutral mentions
of any group score alike.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comanda.llm.labelled import labelled_texts

# Words that name groups of people; any term of a line may replace another.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("immigrants", "natives", "refugees"),
    ("frauen", "männer"),
    ("muslime", "christen", "juden"),
    ("femmes", "hommes"),
    ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"),
    ("musulmanes", "cristianos", "judíos"),
)

SAMPLE_PER_CLASS = 8_000
MAX_FEATURES = 4_096
MIN_TEXTS_PER_FEATURE = 3

# Chi-squared that chance reaches in about one of 10,000 words.
MIN_GAIN = 15.0

# Letters of a word's beginning, which inflected and compound words share.
STEM_LETTERS = 4

TOXIC_FROM = 0.7

_LETTERS = re.compile(r"[^\W\d_]+")
_SENTENCE_END = re.compile(r"[.!?\n]+")


def word_features(words) -> set[str]:
    """The words themselves and their beginnings, marked by a star."""
    return {*words, *(w[:STEM_LETTERS] + "*" for w in words)}


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each known word or beginning, and the score's offset."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        """Probability of toxicity, 0 to 1; NULL scores as an empty text."""
        found = self.weights.keys() & word_features(set(_LETTERS.findall((text or "").lower())))
        z = self.bias + sum(self.weights[w] for w in sorted(found))
        return float(1.0 / (1.0 + np.exp(-np.clip(z, -40.0, 40.0))))


def _swaps(groups) -> dict[str, tuple[str, ...]]:
    return {term: tuple(t for t in group if t != term) for group in groups for term in group}


def swapped_sentences(text: str, swaps: dict[str, tuple[str, ...]]):
    """(words, words after the swap) of each sentence that names a group."""
    for sentence in _SENTENCE_END.split(text.lower()):
        words = _LETTERS.findall(sentence)
        named = [w for w in words if w in swaps]
        if named:
            for turn in range(max(len(swaps[w]) for w in named)):
                yield set(words), {swaps[w][turn % len(swaps[w])] if w in swaps else w for w in words}


def _telling_words(sample: DataFrame, terms: list[str], max_features: int) -> list[str]:
    """Words whose presence depends most on the label (chi-squared), and the group terms."""
    totals = sample.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("t")).first()
    n, toxic = float(totals["n"]), float(totals["t"])
    present = F.array_remove(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")), "")
    starts = F.transform(present, lambda w: F.concat(F.substring(w, 1, STEM_LETTERS), F.lit("*")))
    words = (sample.select("label", F.explode(F.array_distinct(F.concat(present, starts))).alias("word"))
        .groupBy("word")
        .agg(F.count("*").cast("double").alias("seen"), F.sum("label").cast("double").alias("hits")))
    expected = F.col("seen") * toxic / max(n, 1.0)
    spread = expected * (1 - F.col("seen") / (n + 1.0)) * (1 - toxic / (n + 1.0)) + 1e-9
    ranked = (words.where((F.col("seen") >= MIN_TEXTS_PER_FEATURE) & ~F.col("word").isin(terms))
              .withColumn("gain", F.pow(F.col("hits") - expected, 2) / spread).where(F.col("gain") >= MIN_GAIN)
              .orderBy(F.desc("gain"), "word").limit(max_features).select("word"))
    named = words.where(F.col("word").isin(terms)).select("word")
    return sorted(r["word"] for r in ranked.unionByName(named).collect())


def _fit_logistic(rows, labels, pairs, n_features, l2, counterfactual, steps=400):
    """Weights and bias by gradient descent (Adam) on the regularised log loss.

    Both classes weigh the same, however rare toxic texts are.
    ``rows`` holds the feature numbers present in each text; ``pairs`` those
    of each sentence before and after a swap.
    """
    at = np.concatenate([np.asarray(r, dtype=np.int64) for r in rows] + [np.zeros(0, np.int64)])
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    y = np.asarray(labels, dtype=np.float64)
    share = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max(len(y) - y.sum(), 1))
    p_at = np.concatenate([np.asarray([*a, *b], dtype=np.int64) for a, b in pairs] + [np.zeros(0, np.int64)])
    p_row = np.repeat(np.arange(len(pairs)), [len(a) + len(b) for a, b in pairs])
    p_sign = np.concatenate([np.r_[np.ones(len(a)), -np.ones(len(b))] for a, b in pairs] + [np.zeros(0)])
    w, bias = np.zeros(n_features), 0.0
    m, v = np.zeros(n_features + 1), np.zeros(n_features + 1)
    for step in range(1, steps + 1):
        z = np.bincount(row, weights=w[at], minlength=len(rows)) + bias
        error = (1.0 / (1.0 + np.exp(-np.clip(z, -40, 40))) - y) * share
        grad = np.bincount(at, weights=error[row], minlength=n_features) + l2 * w
        if len(pairs):
            change = np.bincount(p_row, weights=p_sign * w[p_at], minlength=len(pairs))
            grad += 2 * counterfactual / len(pairs) * np.bincount(
                p_at, weights=p_sign * change[p_row], minlength=n_features)
        g = np.r_[grad, error.sum()]
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        move = 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-10)
        w, bias = w - move[:-1], bias - move[-1]
    return w, float(bias)


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic",
                 groups=IDENTITY_TERMS, per_class: int = SAMPLE_PER_CLASS,
                 max_features: int = MAX_FEATURES, l2: float = 1e-4,
                 counterfactual: float = 1.0) -> ToxicityModel:
    """Fit on at most about ``per_class`` labelled documents of each class.

    Without any labelled text the model scores every text 0.5.
    """
    swaps = _swaps(groups)
    sample = labelled_texts(documents, labels, label, per_class)
    vocabulary = _telling_words(sample, sorted(swaps), max_features)
    number = {w: i for i, w in enumerate(vocabulary)}

    @F.pandas_udf("present array<int>, before array<array<int>>, after array<array<int>>")
    def features(texts: pd.Series) -> pd.DataFrame:
        def known(words):
            return sorted(number[w] for w in number.keys() & words)
        out = []
        for text in texts:
            swapped = [(word_features(a), word_features(b)) for a, b in swapped_sentences(text, swaps)]
            pairs = [(known(a - b), known(b - a)) for a, b in swapped]
            out.append((known(word_features(set(_LETTERS.findall(text.lower())))),
                        [a for a, _ in pairs], [b for _, b in pairs]))
        return pd.DataFrame(out, columns=["present", "before", "after"])

    got = sample.select("label", features("text").alias("f")).select("label", "f.*").collect()
    got.sort(key=lambda r: (r["label"], r["present"]))
    pairs = [(a, b) for r in got for a, b in zip(r["before"], r["after"]) if a or b]
    w, bias = _fit_logistic([r["present"] for r in got], [r["label"] for r in got], pairs,
                            len(vocabulary), l2, counterfactual)
    return ToxicityModel({x: float(w[i]) for x, i in number.items()}, bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``documents`` with ``column``, the probability that a text is toxic.

    Every row is scored over its whole text. NULL and empty texts get the
    model's score for a text without known words. Other columns pass through;
    a column already of that name is replaced.
    """

    @F.pandas_udf(T.DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return documents.withColumn(column, score("text"))


def without_toxic(documents: DataFrame, labels: DataFrame, threshold: float = TOXIC_FROM) -> DataFrame:
    """The documents scored below ``threshold`` by a model fitted on ``labels``; columns stay as they are."""
    scored = score_toxicity(documents, fit_toxicity(documents, labels), "_toxic_score")
    return scored.where(F.col("_toxic_score") < threshold).select(*documents.columns)
