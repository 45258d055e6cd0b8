"""Record, header and cohort files read by path into numbered lines.

Every loader and report starts from tables of lines (``file_name``,
``line_no``, ``line``), from header tables (``file_name``, ``header``) or from
cohort tables (``line_no``, ``line``). These readers make them from text files
wherever Spark can read.

Only a line feed ends a line, and it is dropped; a carriage return stays, as
do blank and repeated lines. A last line may lack its line feed, and a final
one starts no further line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalrecs.storage import broadcast_if_small, fresh_output_dir


def read_lines(
    spark: SparkSession, path: str | list[str], name: Column | None = None, named_folders: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Every line of the files at ``path`` with its file's name and its number, from 1, within the file.

    ``name`` gives a file's name from Spark's ``_metadata`` column; by default
    it is the last part of the path. With ``named_folders`` each file lies in a
    folder ``file_name=<name>``, as partitioned exports are written, and takes
    its name from there.

    Large files are read in blocks by many tasks. The lines are stored once
    with their block and a running number (in ``output_dir``, or a new shared
    folder), so only a small table of blocks is needed to number them.
    """
    reader = spark.read.schema("value string, file_name string") if named_folders else spark.read
    if name is None:
        name = F.col("file_name") if named_folders else F.col("_metadata.file_name")
    out = output_dir or fresh_output_dir(spark, "text_lines")
    reader.text(path, lineSep="\n").select(
        name.alias("file_name"), F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    ).write.parquet(out)
    lines = spark.read.parquet(out)
    blocks = lines.groupBy("_path", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts, _ = broadcast_if_small(blocks.select(
        "_path", "_block", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift")
    ))
    return lines.join(starts, ["_path", "_block"]).select(
        "file_name", (F.col("_id") + F.col("_shift")).alias("line_no"), "line"
    )


def headers_of(lines: DataFrame) -> DataFrame:
    """The header table of header files read with :func:`read_lines`: their first lines."""
    return lines.where("line_no = 1").select("file_name", F.col("line").alias("header"))
