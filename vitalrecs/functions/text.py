"""Column expressions for raw delimited lines.

Source files are headerless, comma-separated and unquoted. A line is split on
every comma with trailing empty fields kept, fields are neither trimmed nor
unquoted, and an integer field is valid only when it is an optional minus sign
followed by ASCII digits that fit in 32 bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_PATTERN = r"^-?[0-9]+\z"


def strip_one_cr(line: Column) -> Column:
    """Remove one trailing carriage return, as left by CRLF files."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def strip_line_ends(text: Column) -> Column:
    """Remove every trailing CR and LF character and nothing else."""
    return F.regexp_replace(text, r"[\r\n]+\z", "")


def split_fields(line: Column, quote: str | None = None) -> Column:
    """Split a line on every comma, keeping trailing empty fields.

    With a ``quote`` character, commas inside quoted fields do not split, the
    enclosing quotes are removed and doubled quotes inside become one.
    """
    if quote is None:
        return F.split(line, ",", -1)
    q = _regex_escape(quote)
    outside_quotes = f",(?=(?:[^{q}]*{q}[^{q}]*{q})*[^{q}]*$)"
    parts = F.split(line, outside_quotes, -1)
    return F.transform(
        parts,
        lambda f: F.when(
            f.startswith(quote) & f.endswith(quote) & (F.length(f) >= 2),
            F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit(quote * 2), F.lit(quote)),
        ).otherwise(f),
    )


def _regex_escape(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def field(parts: Column, position: int) -> Column:
    """The field at a zero-based position, or NULL when the line is shorter."""
    return F.get(parts, position)


def strict_int(text: Column) -> Column:
    """Parse an optional minus and digits as a 32-bit int; anything else is NULL."""
    return F.when(text.rlike(_INT_PATTERN), text.try_cast("int"))


def is_valid_int(text: Column) -> Column:
    """True when the text parses as a strict int; NULL text is invalid."""
    return F.coalesce(strict_int(text).isNotNull(), F.lit(False))


def contains_text(column: Column | str, key: str) -> Column:
    """Literal, case-sensitive substring test.

    NULL text gives NULL, which ``where`` and ``count_if`` treat as false, so
    NULL never matches. The predicate is left bare so that Spark can push it
    into the Parquet scan.
    """
    c = F.col(column) if isinstance(column, str) else column
    return c.contains(key)


def equals_text(column: Column | str, key: str) -> Column:
    """Exact text equality; NULL never matches (see :func:`contains_text`)."""
    c = F.col(column) if isinstance(column, str) else column
    return c == F.lit(key)


def text_match(column: Column | str, key: str, match: str = "contains") -> Column:
    """Substring (``match="contains"``) or exact (``match="exact"``) text test."""
    if match == "contains":
        return contains_text(column, key)
    if match == "exact":
        return equals_text(column, key)
    raise ValueError(f"match must be 'contains' or 'exact', not {match!r}")
