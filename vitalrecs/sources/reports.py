"""Text reports of cause rankings.

A report is a header line ``binID, count, fraction`` followed by one
``bin, count, fraction`` line per ranked bin. Report lines are built as rows
with a line number from ranked, aggregated counts, then written as text: one
folder per report scope (for example per data year), lines in order inside
each folder's part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalrecs.functions.format import REPORT_HEADER, report_line
from vitalrecs.operators.ordering import with_positions


def ranking_lines(ranked: DataFrame, scope: tuple[str, ...] = (), pos: str = "pos") -> DataFrame:
    """Report lines from ranked rows (``cause_bin``, ``n``, ``fraction``, ``pos``).

    Each scope's header is emitted beside its first-ranked row, so no extra
    aggregate is needed to list the scopes. Line 1 is the header; the bin
    ranked ``p`` is line ``p + 1``.
    """
    data = F.struct(
        (F.col(pos) + 1).cast("int").alias("line_no"),
        report_line(F.col("cause_bin"), F.col("n"), F.col("fraction")).alias("line"),
    )
    header = F.struct(F.lit(1).alias("line_no"), F.lit(REPORT_HEADER).alias("line"))
    lines = F.when(F.col(pos) == 1, F.array(header, data)).otherwise(F.array(data))
    return ranked.select(*scope, F.inline(lines))


def write_scoped_reports(lines: DataFrame, path: str, scope: str) -> None:
    """Write one text report per value of ``scope``, lines in ``line_no`` order.

    The global sort range-partitions the lines, so a large report spreads
    over several tasks whose part files, read in name order, keep the order.
    """
    ordered = lines.orderBy(F.col(scope).asc_nulls_last(), "line_no")
    ordered.select(scope, "line").write.mode("errorifexists").partitionBy(scope).text(path)


def write_single_report(lines: DataFrame, path: str) -> None:
    """Write all lines, in ``line_no`` order, as one text file.

    A single file needs a single writer; the lines are aggregated report rows,
    bounded by the number of ranked bins, not by the records.
    """
    lines.repartition(1).sortWithinPartitions("line_no").select("line").write.mode("errorifexists").text(path)


def numbered(lines: DataFrame, order: list) -> DataFrame:
    """Number report rows 1.. by ``order`` as ``line_no`` (distributed)."""
    return with_positions(lines, order, name="line_no")
