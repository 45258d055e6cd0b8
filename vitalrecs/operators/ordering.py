"""Ranking positions computed without sending a whole table to one task.

``with_positions`` numbers rows 1, 2, ... in a total order, optionally
restarting inside each group of ``within`` columns. A plain
``row_number().over(Window.orderBy(...))`` moves every row to a single task;
instead the rows are range-partitioned and sorted by Spark, the sorted result
is checkpointed so partition contents are fixed, and each row's position is
the number of rows of its group in earlier partitions plus its offset inside
its own partition. The only per-group state is one row per (group,
partition), so the work stays spread across tasks however large the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalrecs.storage import checkpointed


def with_positions(
    df: DataFrame, order: list[Column], within: tuple[str, ...] = (), name: str = "pos", kind: str = "int"
) -> DataFrame:
    """Add a column ``name`` numbering rows by ``order`` inside each ``within`` group.

    ``order`` must be a total order on the rows of a group (end it with the
    group's key) for positions to be deterministic. ``kind`` is ``long`` where
    a group may have more than two thousand million rows.
    """
    group_order = [F.col(c).asc_nulls_last() for c in within]
    ordered = checkpointed(df.orderBy(*group_order, *order))
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    keys = [*within, "_pid"]
    stats = tagged.groupBy(*keys).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    earlier = Window.partitionBy(*within).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.select(
        *[F.col(k).alias(f"_s{i}") for i, k in enumerate(keys)],
        "_first",
        F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_before"),
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_s{i}")) for i, k in enumerate(keys)]
    joined = tagged.join(stats, cond, "inner")
    position = (F.col("_before") + (F.col("_mid") - F.col("_first")) + 1).cast(kind)
    return joined.select(*[F.col(c) for c in df.columns], position.alias(name))


def count_desc_then_key(count_col: str, key_col: str) -> list[Column]:
    """Largest count first, ties by key ascending, a NULL key last."""
    return [F.col(count_col).desc(), F.col(key_col).asc_nulls_last()]


def key_order(key_col: str) -> list[Column]:
    """Key ascending, NULL last."""
    return [F.col(key_col).asc_nulls_last()]
