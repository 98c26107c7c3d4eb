"""Corpus jobs over a folder of Parquet tables: ``(spark, source_dir)`` to a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.llm import (
    alignment,
    centroids,
    decontaminate,
    fertility,
    language,
    mixing,
    near_duplicates,
    quality,
    secrets,
    set_sketches,
    shards,
    toxicity,
    urls,
)
from comanda.llm.store import stored
from comanda.llm.words import word_count

# Sites and languages the crawl keeps out, and the exceptions: host, path, verdict.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Fold of a document by the checksum of its id, for held-out evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; fold 1 of 3 is never learned from."""
    documents = _table(spark, source_dir, "documents")
    labels = _table(spark, source_dir, "labels").where(_fold(3) != 1)
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"),
                                     toxicity.fit_toxicity(documents, labels))
    return scored.select(
        "doc_id", (_fold(3) == 1).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document; fold 2 of 4 is never learned from."""
    documents = _table(spark, source_dir, "documents")
    labels = _table(spark, source_dir, "labels").where(_fold(4) != 2)
    scored = quality.score_quality(documents.select("doc_id", "text"),
                                   quality.fit_quality(documents, labels))
    return scored.select(
        "doc_id", (_fold(4) == 2).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= quality.GOOD_FROM).cast("int").alias("predicted"))


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; fold 2 of 4 is never learned from."""
    documents = _table(spark, source_dir, "documents")
    model = language.fit_language(documents.where(_fold(4) != 2))
    found = language.identify_language(documents.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred",
                        F.col("lang_score").alias("score"))


def fertility_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text and token measures of every document, and whether the rules keep it."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    judged = fertility.fertility_verdict(fertility.measure_fertility(documents))
    return judged.select(
        "doc_id", *(F.col(f"fertility.{c}") for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "base_failed", "kept", *(F.col(f"fertility.{c}") for c in (
            "script", "chars_per_token", "partial_share", "token_entropy")))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that the mix of all sources takes of every document, and the shards they go to.

    ``pieces`` lists shard:begin:length of each range of words.
    """
    rows = stored(_table(spark, source_dir, "documents").select(
        F.monotonically_increasing_id().alias("row"), F.xxhash64("doc_id", "text").alias("place"), "doc_id", "source",
        word_count(F.col("text")).alias("size")), "document-sizes")
    return rows.drop("source", "place").join(mixing.mix_rows(rows.drop("doc_id")), "row").select(
        "doc_id", "size", "source_size", "target", "taken",
        F.array_join(F.transform("pieces", lambda p: F.concat_ws(":", p["shard"], p["begin"], p["length"])),
                     ",").alias("pieces"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard of every document, none over 64 MiB of text."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    return shards.assign_shards(documents).select(
        "doc_id", "shard", "shard_bytes", F.octet_length("text").alias("n_bytes"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in documents, with the words that agree."""
    return decontaminate.find_leaks(_table(spark, source_dir, "documents"),
                                    _table(spark, source_dir, "benchmark"))


def duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(_table(spark, source_dir, "documents"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = secrets.find_secrets(_table(spark, source_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", *(of(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
                        F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the URL rules let every page in."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(_table(spark, source_dir, "pages"), rules)


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster of every usable embedding, with its centroid's hash."""
    found = centroids.cluster_vectors(_table(spark, source_dir, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join(
        F.col("centroid").cast("array<string>"), ","), 256)).drop("centroid")


def sketched_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of nearly equal texts of every document, and the one to keep."""
    return set_sketches.sketched_duplicates(_table(spark, source_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers match in every document."""
    return alignment.align_tokenizers(_table(spark, source_dir, "documents"))
