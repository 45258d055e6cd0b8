"""Frequent values with estimated shares, from one bounded summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stands for NULL, which the summary would leave out.
_NULL_CODE = -(2**31)


def heavy_hitters(
    df: DataFrame, column: str, min_share: float = 0.01, floor_share: float = 0.008, tracked: int = 20_000
) -> DataFrame:
    """The values of an int column that hold at least about ``min_share`` of the rows.

    Every value with an exact share of ``min_share`` or more is returned and
    none below ``floor_share``. The summary keeps ``tracked`` counters and
    merges like any aggregate, so memory and shuffle stay bounded however many
    distinct values there are. Estimates are exact while there are fewer
    values than counters; else they are off by a few ``1 / tracked`` of all rows.
    """
    most = int(1 / floor_share) + 1
    code = F.coalesce(F.col(column).cast("int"), F.lit(_NULL_CODE))
    summary = df.agg(
        F.call_function("approx_top_k", code, F.lit(most), F.lit(tracked)).alias("top"), F.count(F.lit(1)).alias("rows")
    )
    share = F.col("hit.count").cast("double") / F.col("rows")
    hits = summary.select("rows", F.explode("top").alias("hit")).where(share >= (min_share + floor_share) / 2)
    return hits.select(F.nullif(F.col("hit.item"), F.lit(_NULL_CODE)).alias("value"), share.alias("fraction"))
