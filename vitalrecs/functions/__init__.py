"""Column expressions shared by the readers, operators and reports."""

from vitalrecs.functions.format import REPORT_HEADER, delimited_line, report_line, six_decimals
from vitalrecs.functions.text import (
    contains_text,
    equals_text,
    field,
    is_valid_int,
    split_fields,
    strict_int,
    strip_line_ends,
    strip_one_cr,
)

__all__ = [
    "REPORT_HEADER",
    "contains_text",
    "delimited_line",
    "equals_text",
    "field",
    "is_valid_int",
    "report_line",
    "six_decimals",
    "split_fields",
    "strict_int",
    "strip_line_ends",
    "strip_one_cr",
]
