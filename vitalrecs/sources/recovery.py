"""A second reading of lines that strict loading rejects.

Strict loading splits on every comma and takes whole numbers only as a minus
and digits. Many rejected lines are sound records written by another program:
quoted fields that hold commas, blanks around numbers, numbers ending in
``.0``, numbers left empty. The second reading allows exactly these. What it
cannot read without doubt stays rejected, with the reason:

* ``blank`` -- nothing on the line
* ``short`` -- too few fields, also with quoted fields read as one
* ``bad_int`` -- other text where the layout has a number
* ``no_year`` -- all fields can be read but the data year is empty
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalrecs.functions.text import field, split_fields, strip_one_cr
from vitalrecs.schema import DEATH_RECORD_COLUMNS, INT_FIELDS, LAYOUTS, LINE_KEY_COLUMNS, RECORD_COLUMNS, Layout
from vitalrecs.sources.layouts import reject_reason
from vitalrecs.storage import fresh_output_dir

# A comma and the field after it, which is quoted as a whole or free of commas.
_QUOTED_OR_PLAIN = r',("[^"]*"(?=,|\z)|[^,]*)'
_LOOSE_INT = r"^ *(-?[0-9]+)(?:\.0)? *\z"


def quoted_fields(line: Column) -> Column:
    """The fields of a line; a field in double quotes may hold commas and loses the quotes."""
    parts = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_QUOTED_OR_PLAIN), 1)
    return F.transform(parts, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) > 1), f.substr(F.lit(2), F.length(f) - 2)
    ).otherwise(f))


def loose_int(text: Column) -> Column:
    """A whole number that may have blanks around it and end in ``.0``; anything else is null."""
    return F.regexp_extract(text, _LOOSE_INT, 1).try_cast("int")


def _is_empty(text: Column) -> Column:
    return F.length(F.trim(text)) == 0


def reread_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Every line that strict loading rejects, typed anew, with the ``reason`` why it stays rejected or null."""
    text = strip_one_cr(F.col("line"))
    strict = lines.select(*LINE_KEY_COLUMNS, "line", text.alias("_text")).withColumn("_plain", split_fields(F.col("_text")))
    rejected = strict.where(reject_reason(F.col("_text"), F.col("_plain"), layout).isNotNull())
    anew = rejected.withColumn("_parts", quoted_fields(F.col("_text")))
    raw = {name: field(F.col("_parts"), layout.position(name)) for name in RECORD_COLUMNS}
    typed = anew.select(
        *LINE_KEY_COLUMNS, "line", "_text", F.size("_parts").alias("_size"),
        *[(loose_int(raw[name]) if name in INT_FIELDS else raw[name]).alias(name) for name in RECORD_COLUMNS],
        reduce(Column.__and__, [loose_int(raw[name]).isNotNull() | _is_empty(raw[name]) for name in INT_FIELDS]).alias("_ints"),
    )
    reason = (
        F.when(F.col("_text") == "", "blank").when(F.col("_size") < layout.min_fields, "short")
        .when(~F.col("_ints"), "bad_int").when(F.col("data_year").isNull(), "no_year")
    )
    return typed.select(*LINE_KEY_COLUMNS, *RECORD_COLUMNS, reason.alias("reason"), "line")


def recover_lines(layout_lines: dict[str, DataFrame], output_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Read the rejected lines of several layouts anew: the recovered records, and the lines that stay rejected.

    Both are written in one pass under ``output_dir`` (by default a fresh
    folder), so the lines left over, unchanged and with their reason, are kept
    for whoever has to look into them.
    """
    spark = next(iter(layout_lines.values())).sparkSession
    path = output_dir or fresh_output_dir(spark, "recovered")
    every = reduce(DataFrame.unionByName, [
        reread_lines(lines, LAYOUTS[name]).select(F.lit(name).alias("layout"), "*") for name, lines in layout_lines.items()
    ])
    outcome = F.when(F.col("reason").isNull(), "recovered").otherwise("rejected").alias("outcome")
    every.select("*", outcome).write.partitionBy("outcome").parquet(path)
    written = spark.read.schema(every.select("*", outcome).schema).parquet(path)
    fields = [c for c in DEATH_RECORD_COLUMNS if c in RECORD_COLUMNS]
    recovered = written.where("outcome = 'recovered'").select("layout", *LINE_KEY_COLUMNS, *fields)
    return recovered, written.where("outcome = 'rejected'").select("layout", *LINE_KEY_COLUMNS, "reason", "line")
