"""Intermediate tables in the folder that every executor shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from comanda.plans.workspace import fresh_dir

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def in_few_parts(df: DataFrame, rows: int, per_part: int = 100_000) -> DataFrame:
    """``df``, of about ``rows`` rows, in no more parts than they fill or the session has cores.

    A small table would else be written as one tiny file per shuffle partition.
    """
    return df.coalesce(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // per_part)))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    The result has no lineage, so a lost executor costs no recomputation, and
    Spark knows its size when it plans the next join. The write's shuffle files
    are removed as soon as it ends, so long loops do not fill the disks.
    """
    path, conf = fresh_dir(df.sparkSession, purpose), df.sparkSession.conf
    before = conf.get(_DROP_SHUFFLES)
    conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_DROP_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def wide_rows(df: DataFrame, batch: int = 1_000, megabytes: int = 16) -> DataFrame:
    """``df``, with the session set to hand Python functions small batches.

    Texts are wide: the usual 10,000 rows per batch would fill an executor's
    memory beside its heap, and so would a thousand very long ones. A batch
    ends after ``batch`` rows or about so many ``megabytes``. Smaller settings
    are left as they are, and so are sizes set with a unit.
    """
    conf = df.sparkSession.conf
    for setting, most in (("maxRecordsPerBatch", batch), ("maxBytesPerBatch", megabytes << 20)):
        name = f"spark.sql.execution.arrow.{setting}"
        now = conf.get(name).removesuffix("b")
        if now.lstrip("-").isdigit() and not 0 < int(now) <= most:
            conf.set(name, str(most))
    return df
