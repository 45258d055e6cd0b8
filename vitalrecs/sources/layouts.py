"""Typing of raw delimited lines by positional layout, with validation.

Input is a table of raw lines with ``file_name``, ``line_no`` and ``line``.
Each line loses one trailing CR and is split on every comma. Two readings
exist:

By default nothing is unquoted and a header line is read as a record, as the
files are plain comma-joined text; ``quote='"'`` and ``header=True`` read
quoted CSV and files that start with a header line.

* **lenient** (:func:`load_layout`): one row per non-blank line; missing or
  invalid integers are NULL, string fields keep their text and are NULL only
  when the line is too short.
* **strict** (:func:`validate_lines`, :func:`accepted_records`): a line is
  rejected as ``blank`` when empty, else ``short`` when it has fewer fields
  than the layout needs, else ``bad_int`` when any of its 14 integer fields is
  invalid. The first reason applies.

All of it is column expressions over one scan, so the parse runs inside
whole-stage code generation and partitions like the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalrecs.functions.text import field, is_valid_int, split_fields, strict_int, strip_one_cr
from vitalrecs.schema import (
    COLLEGE,
    INT_FIELDS,
    LAYOUTS,
    LINE_KEY_COLUMNS,
    RECORD_COLUMNS,
    Layout,
)

REJECT_REASONS = ("blank", "short", "bad_int")


def _layout(layout: Layout | str) -> Layout:
    return LAYOUTS[layout] if isinstance(layout, str) else layout


def typed_fields(parts: Column, layout: Layout) -> list[Column]:
    """The 18 record fields, typed, from a split line."""
    out = []
    for name in RECORD_COLUMNS:
        raw = field(parts, layout.position(name))
        out.append((strict_int(raw) if name in INT_FIELDS else raw).alias(name))
    return out


def reject_reason(text: Column, parts: Column, layout: Layout) -> Column:
    """Why a line fails strict validation, or NULL when it passes."""
    int_ok = [is_valid_int(field(parts, layout.position(name))) for name in INT_FIELDS]
    all_ints = int_ok[0]
    for ok in int_ok[1:]:
        all_ints = all_ints & ok
    return (
        F.when(text == "", F.lit("blank"))
        .when(F.size(parts) < layout.min_fields, F.lit("short"))
        .when(~all_ints, F.lit("bad_int"))
    )


def _keys(lines: DataFrame) -> list[str]:
    return [c for c in LINE_KEY_COLUMNS if c in lines.columns]


def _prepared(lines: DataFrame, quote: str | None = None, header: bool = False) -> DataFrame:
    """Lines without one trailing CR, split into ``_parts``.

    ``quote`` makes commas inside quoted fields part of the field; ``header``
    drops the first line of every file.
    """
    if header:
        lines = lines.where(F.col("line_no") != 1)
    text = strip_one_cr(F.col("line"))
    return lines.select(*_keys(lines), F.col("line").alias("_raw"), text.alias("_text")).select(
        "*", split_fields(F.col("_text"), quote).alias("_parts")
    )


def load_layout(
    lines: DataFrame, layout: Layout | str = COLLEGE, quote: str | None = None, header: bool = False
) -> DataFrame:
    """Lenient load: one typed row per non-blank line, keyed by file and line number when present."""
    lay = _layout(layout)
    prepared = _prepared(lines, quote, header).where(F.col("_text") != "")
    return prepared.select(*_keys(lines), *typed_fields(F.col("_parts"), lay))


def validate_lines(
    lines: DataFrame, layout: Layout | str = COLLEGE, quote: str | None = None, header: bool = False
) -> DataFrame:
    """Every line with its typed fields, its reject reason (NULL when accepted) and its unchanged text."""
    lay = _layout(layout)
    prepared = _prepared(lines, quote, header)
    parts = F.col("_parts")
    return prepared.select(
        *_keys(lines),
        *typed_fields(parts, lay),
        reject_reason(F.col("_text"), parts, lay).alias("reason"),
        F.col("_raw").alias("line"),
    )


def accepted_records(
    lines: DataFrame, layout: Layout | str = COLLEGE, quote: str | None = None, header: bool = False
) -> DataFrame:
    """Strict load: the typed rows of the lines that pass validation."""
    checked = validate_lines(lines, layout, quote, header)
    return checked.where(F.col("reason").isNull()).select(*LINE_KEY_COLUMNS, *RECORD_COLUMNS)


def quarantined_lines(
    lines: DataFrame, layout: Layout | str = COLLEGE, quote: str | None = None, header: bool = False
) -> DataFrame:
    """The lines that fail strict validation, with their reason and text."""
    checked = validate_lines(lines, layout, quote, header)
    return checked.where(F.col("reason").isNotNull()).select(*LINE_KEY_COLUMNS, "reason", "line")


def load_audit(
    lines: DataFrame, layout: Layout | str = COLLEGE, quote: str | None = None, header: bool = False
) -> DataFrame:
    """Per file: lines read, loaded, and rejected for each reason, in one aggregate."""
    lay = _layout(layout)
    prepared = _prepared(lines, quote, header)
    reason = reject_reason(F.col("_text"), F.col("_parts"), lay)
    tagged = prepared.select("file_name", reason.alias("reason"))
    return tagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("reason").isNull()).alias("n_loaded"),
        *[F.count_if(F.col("reason") == r).alias(f"n_{r}") for r in REJECT_REASONS],
    )


def load_all_layouts(layout_lines: dict[str, DataFrame]) -> DataFrame:
    """Union of the lenient loads of several layouts, tagged by layout name."""
    frames = [
        load_layout(lines, name).select(F.lit(name).alias("layout"), "*")
        for name, lines in layout_lines.items()
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
