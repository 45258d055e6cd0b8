"""Formatting of report lines.

Reports carry a header line and then ``bin, count, fraction`` lines joined by a
comma and a space. The fraction has six decimals, rounded half up from the
exact value of the double, so 1/128 prints as ``0.007813``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header line of the cause reports.
REPORT_HEADER = "binID, count, fraction"


def six_decimals(fraction: Column) -> Column:
    """Format a double with six decimals, half up from its exact binary value.

    The value, from 0 to 1000, is taken apart into two whole
    numbers that together hold it exactly in units of 2^-76; rounding then
    happens on decimals. Formatting functions and casts would round the
    double's shortest text instead. NULL stays NULL.
    """
    def whole(value: Column | int) -> Column:
        return (F.lit(str(value)) if isinstance(value, int) else value).cast("decimal(38,0)")

    scaled = fraction * F.lit(float(2**30))
    high = F.floor(scaled)
    low = (scaled - high) * F.lit(float(2**46))
    units = (whole(high) * whole(2**46)).cast("decimal(38,0)") + whole(low)
    rounded = (units.cast("decimal(30,0)") * F.lit(10**6).cast("decimal(7,0)")).cast("decimal(38,0)") + whole(2**75)
    millionths = F.call_function("div", rounded.cast("decimal(38,0)"), whole(2**76))
    digits = F.lpad((millionths % 10**6).cast("string"), 6, "0")
    return F.concat_ws(".", F.call_function("div", millionths, F.lit(10**6)).cast("string"), digits)


def report_line(bin_col: Column, count: Column, fraction: Column) -> Column:
    """``bin, count, fraction``; a NULL bin prints as an empty field."""
    return F.concat_ws(
        ", ",
        F.coalesce(bin_col.cast("string"), F.lit("")),
        count.cast("string"),
        six_decimals(fraction),
    )


def delimited_line(columns: list[Column], sep: str = ",") -> Column:
    """Join columns as text; NULL becomes an empty field rather than vanishing."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("")) for c in columns])
