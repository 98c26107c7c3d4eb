"""Bounded samples of labelled documents to fit small models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.llm.store import stored, wide_rows

_HASH_SPACE = 1_000_000


def thinned(rows: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each class at most, chosen by a hash of ``key``.

    Classes at or below the bound stay whole. The same rows are chosen on
    every run and for any partitioning.
    """
    counts = rows.groupBy(label).count().collect()
    keep = F.lit(False)
    for row in counts:
        share = min(1.0, per_class / row["count"])
        keep = keep | ((F.col(label) == F.lit(row[label]))
                       & (F.pmod(F.xxhash64(key), F.lit(_HASH_SPACE)) < int(share * _HASH_SPACE)))
    return rows.where(keep)


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str,
                   per_class: int) -> DataFrame:
    """Distinct (text, label) of a bounded sample of the labelled documents.

    ``labels`` has ``doc_id`` and the ``label`` column. Rows without a label or
    text are left out; a document labelled twice takes the larger label. The
    thinned labels are small by construction, so they are broadcast and the
    documents' texts are not shuffled.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
             .groupBy("doc_id").agg(F.max(label).alias("label")))
    chosen = stored(thinned(known, "label", "doc_id", per_class), "labels")
    texts = wide_rows(documents).select("doc_id", "text").where(F.col("text").isNotNull())
    sample = texts.join(F.broadcast(chosen), "doc_id").select("text", "label")
    return stored(sample.dropDuplicates(["text", "label"]), "labelled-texts")
