"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalrecs.storage import fresh_output_dir

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, job: str, codec: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to the session's shared folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks that read the
    files, never the steps that made them. Shuffle files of the write go as soon
    as it ends, so a job of several steps needs disk for one of them at a time.
    ``codec`` names a compression other than the session's.
    """
    spark = df.sparkSession
    path = fresh_output_dir(spark, job)
    writer = df.write if codec is None else df.write.option("compression", codec)
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        writer.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def utf8(text: Column | str) -> Column:
    """The text's UTF-8 bytes; a null text is an empty one."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("binary"), F.lit(b""))
