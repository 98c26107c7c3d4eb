"""Find benchmark passages in training texts, also with words replaced.

A spaced seed is a mask over neighbouring words: it hashes the words at its
marked places and ignores the rest, so a replaced word at an ignored place
leaves the hash as it was. Documents and benchmark items that share a seed
hash are aligned there, and the alignment counts as a leak when most words of
a window around it are equal, or when it holds a shorter passage word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.llm.store import stored
from comanda.llm.words import let
from comanda.operators.joins import checked_broadcast

# Marked (1) and ignored (0) words. For any two replaced words next to each
# other or apart, some placement of some mask avoids both.
MASKS = ("1101011", "1110101", "1011011")
WINDOW = 20
MIN_WORDS = 10
MIN_EQUAL = 0.75


def hashed_words(text: Column) -> Column:
    """Hashes of the text's words, without case and punctuation; empty for NULL."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w))


def seeds(texts: DataFrame, key: str, masks=MASKS) -> DataFrame:
    """``key``, word position and hash of every mask at every place of ``_words``.

    Texts shorter than a mask have no seed.
    """
    span = max(map(len, masks))
    shifted = F.arrays_zip(*(F.slice("_words", i + 1, F.greatest(F.size("_words") - span + 1, F.lit(0)))
                             .alias(f"w{i}") for i in range(span)))
    runs = texts.select(key, F.posexplode(shifted).alias("at", "run"))
    return runs.select(key, "at", F.explode(F.array(*(
        F.xxhash64(F.lit(n), *(F.col(f"run.w{i}") for i, used in enumerate(mask) if used == "1"))
        for n, mask in enumerate(masks)))).alias("seed"))


def _best_window(equal: Column, window: int) -> Column:
    """Most equal words in any ``window`` neighbouring places."""
    sums = let(F.size(equal), lambda n: F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), n - window + 1)),
        lambda i: F.aggregate(F.slice(equal, i, window), F.lit(0), lambda total, x: total + x)))
    return F.array_max(sums)


def _longest_run(equal: Column) -> Column:
    """Most equal words in a row."""
    def step(seen: Column, x: Column) -> Column:
        return let((seen["run"] + 1) * x, lambda run: F.struct(
            run.alias("run"), F.greatest(seen["best"], run).alias("best")))

    return F.aggregate(equal, F.struct(F.lit(0).alias("run"), F.lit(0).alias("best")), step, lambda seen: seen["best"])


def find_leaks(documents: DataFrame, benchmark: DataFrame, masks=MASKS, window: int = WINDOW,
               min_words: int = MIN_WORDS, min_equal: float = MIN_EQUAL) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, equal_words, compared_words.

    One row per document and item, for the best alignment. The window shrinks
    to the part that both texts cover, but not below ``min_words``: shorter
    items are never reported. Where the window has too few equal words, a run of
    at least ``min_words`` equal words is compared on its own, so a short quote
    from the middle of an item is found if no word is replaced. NULL and empty
    texts match nothing, and repeated rows count once.
    """
    items = stored(benchmark.select("item_id", hashed_words(F.col("text")).alias("_words"))
                   .where(F.size("_words") >= min_words).distinct(), "benchmark-words")
    sized = items.select("item_id", F.size("_words").alias("item_size"), "_words")
    known = checked_broadcast(seeds(sized.withColumn("item", F.struct("item_id", "item_size")), "item", masks)
                              .select("seed", "item.*", F.col("at").alias("item_at")).distinct())
    texts = documents.select("doc_id", hashed_words(F.col("text")).alias("_words"))
    hits = stored(seeds(texts, "doc_id", masks).join(known, "seed")
                  .select("doc_id", "item_id", "item_size", (F.col("at") - F.col("item_at")).alias("shift"))
                  .distinct(), "seed-hits")

    # Only documents with a hit are read again, to compare the words around it.
    touched = checked_broadcast(hits.select("doc_id").distinct())
    again = (documents.select("doc_id", "text").join(touched, "doc_id", "left_semi")
             .select("doc_id", hashed_words(F.col("text")).alias("_doc")))
    begin, item_begin = F.greatest(F.col("shift"), F.lit(0)), F.greatest(-F.col("shift"), F.lit(0))
    common = F.least(F.size("_doc") - begin, F.col("item_size") - item_begin)
    # A repetitive document has as many hits as words, so each keeps only the words beside its item.
    beside = (again.join(hits, "doc_id").where(common >= min_words)
              .select("doc_id", "item_id", "item_size", "shift", common.alias("common"),
                      F.slice("_doc", begin + 1, common).alias("_part")))
    aligned = beside.join(sized, ["item_id", "item_size"])
    equal = F.zip_with(F.col("_part"),
                       F.slice("_words", item_begin + 1, F.col("common")),
                       lambda a, b: (a == b).cast("int"))
    size = F.least(F.lit(window), "common")

    def judged(e: Column) -> Column:
        most, run = _best_window(e, window), _longest_run(e)
        return let(most, lambda n: F.when(n >= F.ceil(F.lit(min_equal) * size), F.struct(
            n.alias("equal_words"), size.alias("compared_words"))).otherwise(
            let(run, lambda r: F.when(r >= min_words, F.struct(
                r.alias("equal_words"), r.alias("compared_words"))))))

    return (aligned.select("doc_id", "item_id", let(equal, judged).alias("found")).where("found is not null")
            .groupBy("doc_id", "item_id")
            .agg(F.max("found").alias("best"))
            .select("doc_id", "item_id", "best.*"))


def without_leaks(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark passage."""
    leaks = checked_broadcast(find_leaks(documents, benchmark, **options).select("doc_id").distinct())
    return documents.join(leaks, "doc_id", "left_anti").select(*documents.columns)
