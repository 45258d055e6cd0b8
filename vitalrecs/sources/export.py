"""Export of typed records as headerless 18-field lines, and reading them back.

Fields are written in record field order, integers as plain decimals,
strings unchanged and NULL as an empty field, with no quoting and no header.
Reading the lines back with the export layout gives the same values, except
that a NULL string field returns as ``''``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalrecs.functions.format import delimited_line
from vitalrecs.schema import EXPORT, RECORD_COLUMNS
from vitalrecs.sources.layouts import load_layout


def export_line(columns: tuple[str, ...] = RECORD_COLUMNS):
    """The export line of a typed row."""
    return delimited_line([F.col(c) for c in columns])


def export_lines(records: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One ``line`` per typed row (repeats kept), with optional key columns."""
    return records.select(*keys, export_line().alias("line"))


def write_export(records: DataFrame, path: str) -> None:
    """Write the export lines of all rows as headerless text files."""
    export_lines(records).write.mode("errorifexists").text(path)


def read_export_text(spark: SparkSession, path: str) -> DataFrame:
    """The written export lines as a ``line`` column."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read export lines back into the 18 typed record columns."""
    return load_layout(read_export_text(spark, path), EXPORT).select(*RECORD_COLUMNS)
