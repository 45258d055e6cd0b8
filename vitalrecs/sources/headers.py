"""Named-field files: data lines whose columns a separate header file names.

Each data file has a one-line header file of comma-separated names. Names lose
trailing CR and LF characters and nothing else; a header that repeats a name is
an error. Data lines lose one trailing CR and split on every comma; the i-th
name holds field i as text, NULL when the line is shorter.

The header table has one row per data file, so it is small next to the lines;
it is broadcast only after its row count is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalrecs.functions.text import split_fields, strip_line_ends, strip_one_cr
from vitalrecs.storage import DEFAULT_BROADCAST_ROWS, broadcast_if_small


def _names(header: Column) -> Column:
    return F.transform(F.split(header, ",", -1), strip_line_ends)


def header_fields(headers: DataFrame) -> DataFrame:
    """Per header file: its stripped names and whether any name repeats."""
    names = _names(F.col("header"))
    return headers.select(
        "file_name",
        names.alias("names"),
        (F.size(F.array_distinct(names)) != F.size(names)).alias("repeats"),
    )


def parse_header_file(headers: DataFrame) -> DataFrame:
    """One row per (file_name, position, name); files whose names repeat give no rows."""
    parsed = header_fields(headers).where(~F.col("repeats"))
    return parsed.select("file_name", F.posexplode("names").alias("position", "name")).select(
        "file_name", F.col("position").cast("int").alias("position"), "name"
    )


def header_errors(headers: DataFrame) -> DataFrame:
    """The header files that repeat a name, reported with the repeated names."""
    exploded = header_fields(headers).where(F.col("repeats")).select(
        "file_name", F.explode("names").alias("name")
    )
    return exploded.groupBy("file_name", "name").count().where(F.col("count") > 1).select(
        "file_name", F.col("name").alias("repeated_name")
    )


def field_names(headers: DataFrame) -> list[str]:
    """Every name used by any header, ordered by its first position and then by name."""
    rows = (
        parse_header_file(headers)
        .groupBy("name")
        .agg(F.min("position").alias("first"))
        .orderBy("first", "name")
        .select("name")
        .collect()
    )
    return [r["name"] for r in rows]


def scan_sidecar_header(
    lines: DataFrame,
    headers: DataFrame,
    names: list[str] | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Read each data line as text columns named by its own file's header.

    ``names`` fixes the output columns; by default every name any header uses.
    Each name's position is resolved once per header file, on the small
    header side, so a line costs one split and one array lookup per column.
    Reading any column of a line fails if the header of its file repeats a name
    or is missing.
    """
    if names is None:
        names = field_names(headers)
    positions = header_fields(headers).select(
        F.col("file_name").alias("_h_file"),
        F.col("repeats").alias("_h_repeats"),
        *[(F.array_position(F.col("names"), n) - 1).cast("int").alias(f"_h_{i}") for i, n in enumerate(names)],
    )
    small, _ = broadcast_if_small(positions, max_broadcast_rows)
    parts = split_fields(strip_one_cr(F.col("line"))).alias("_parts")
    joined = lines.select("file_name", "line_no", parts).join(
        small, F.col("file_name") == F.col("_h_file"), "left"
    )

    # Names and fields both carry the check, so it holds whichever columns a report reads.
    def checked(value: Column) -> Column:
        problem = F.when(F.col("_h_file").isNull(), "no header for ").when(F.col("_h_repeats"), "header repeats a name: ")
        error = F.raise_error(F.concat(problem, F.col("file_name")))
        return F.when(problem.isNull(), value).otherwise(error)

    fields = joined.select(
        checked(F.col("file_name")).alias("file_name"), "line_no", checked(F.col("_parts")).alias("_parts"),
        *[f"_h_{i}" for i in range(len(names))],
    )
    return fields.select(
        "file_name", "line_no", *[F.get(F.col("_parts"), F.col(f"_h_{i}")).alias(n) for i, n in enumerate(names)]
    )
