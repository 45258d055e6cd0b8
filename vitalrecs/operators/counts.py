"""Counting, conditional ratios and shares.

Every ratio here is a share of deaths: ``n_match`` rows meeting a condition
over ``n_total`` rows of the same group. Numerator and denominator come from
one aggregate with ``count_if``, so each report is one scan and one shuffle of
partial aggregates; Spark's map-side partial aggregation means a key holding a
third of all rows still sends one row per task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(keys: str | list[str] | tuple[str, ...]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def fraction(n_match: Column, n_total: Column) -> Column:
    """n_match / n_total as a double; NULL when the total is 0."""
    return F.try_divide(n_match.cast("double"), n_total.cast("double"))


def count_by_key(records: DataFrame, keys: str | list[str], name: str = "n") -> DataFrame:
    """Rows per value of the key columns; NULL is a value."""
    return records.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name))


def count_where(records: DataFrame, predicate: Column, name: str = "n") -> DataFrame:
    """One row: the number of rows meeting the predicate (0 for an empty table)."""
    return records.agg(F.count_if(F.coalesce(predicate, F.lit(False))).alias(name))


def join_counts(subset_counts: DataFrame, total_counts: DataFrame, keys: str | list[str]) -> DataFrame:
    """Inner-join per-key subset counts (``n_match``) with per-key totals (``n_total``).

    Keys are matched NULL-safely, so a NULL key pairs with the NULL key.
    Keys absent from either side are dropped.
    """
    ks = _cols(keys)
    left = subset_counts.select(*ks, "n_match")
    right = total_counts.select(*[F.col(k).alias(f"_t_{k}") for k in ks], "n_total")
    cond = [F.col(k).eqNullSafe(F.col(f"_t_{k}")) for k in ks]
    return left.join(right, cond, "inner").select(*ks, "n_match", "n_total")


def conditional_ratio(
    records: DataFrame,
    keys: str | list[str],
    match: Column,
    keep_zero: bool = False,
) -> DataFrame:
    """Per key: ``n_match`` rows meeting ``match``, ``n_total`` rows, and their ``fraction``.

    Groups with no matching row are dropped unless ``keep_zero``.
    """
    ks = _cols(keys)
    agg = records.groupBy(*ks).agg(
        F.count_if(F.coalesce(match, F.lit(False))).alias("n_match"),
        F.count(F.lit(1)).alias("n_total"),
    )
    if not keep_zero:
        agg = agg.where(F.col("n_match") > 0)
    return agg.select(*ks, "n_match", "n_total", fraction(F.col("n_match"), F.col("n_total")).alias("fraction"))


def share_of_total(counts: DataFrame, scope: str | list[str] | tuple[str, ...], n: str = "n") -> DataFrame:
    """Add ``fraction``: each group's count over the total of its scope.

    Apply to aggregated counts. Scope totals are summed from those counts and
    joined back on the scope columns (NULL-safe); an empty scope means one
    grand total, computed once as a scalar subquery.
    """
    scope_cols = _cols(scope)
    if scope_cols:
        totals = counts.groupBy(*scope_cols).agg(F.sum(n).alias("_total"))
        right = totals.select(*[F.col(s).alias(f"_x_{s}") for s in scope_cols], "_total")
        cond = [F.col(s).eqNullSafe(F.col(f"_x_{s}")) for s in scope_cols]
        joined = counts.join(right, cond, "inner").drop(*[f"_x_{s}" for s in scope_cols])
    else:
        joined = counts.withColumn("_total", counts.select(F.sum(n)).scalar())
    return joined.withColumn("fraction", fraction(F.col(n), F.col("_total"))).drop("_total")
