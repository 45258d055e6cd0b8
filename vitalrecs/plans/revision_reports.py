"""Reports on how figures came about, how sure they are, and which of them may be published.

Rows that share a ``record_id`` are copies of one death and count once. Each
report reduces the deaths in one pass to counts per combination of codes; what
follows works on those counts, whose number depends on the codes and dates in
use and not on the number of deaths.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalrecs.functions.dates import utc_day
from vitalrecs.functions.text import contains_text, equals_text
from vitalrecs.operators import cohorts as coh
from vitalrecs.operators.counts import fraction
from vitalrecs.operators.disclosure import hidden_counts
from vitalrecs.operators.latent_classes import latent_classes
from vitalrecs.plans.cohort_reports import five_field_cohorts, four_field_cohorts
from vitalrecs.plans.comparison_reports import AGE_NOT_STATED, DEMOGRAPHICS, distinct_deaths
from vitalrecs.sources.tables import death_records
from vitalrecs.storage import checkpointed

SMALLEST_PUBLISHED = 10
PROFILE_CODES = ("sex", "marital_status", "race", "hispanic_code", "age_bin_27", "edu_2003", "manner", "cause_bin_39")
REDRAWS = 4000
SEED = 20
RAKING_ROUNDS = 2000
RAKING_ERROR = 1e-5


# ------------------------------------------------------------------ as of a date

def shares_as_of(records: DataFrame, cohorts: DataFrame, event: Column) -> DataFrame:
    """Per cohort and load date: members meeting ``event`` and members among the deaths known by that day.

    A death is known from its first delivery on. Every cohort has a row for
    each date on which any death arrived, in a cohort or not.
    """
    masks = ["sex", "_age_mask", "_race_mask", "_edu_mask"]
    hit = F.coalesce(event, F.lit(False)).alias("_hit")
    deaths = records.select("record_id", "sex", *coh.band_masks(), hit, utc_day(records, "loaded_at").alias("_day"))
    known = deaths.groupBy("record_id", *masks, "_hit").agg(F.min("_day").alias("as_of"))
    profiles = checkpointed(
        known.groupBy(*masks, "as_of").agg(F.count(F.lit(1)).alias("_n"), F.count_if("_hit").alias("_n_match"))
    )
    arrived = coh.profile_totals(profiles, cohorts, ("as_of",), ("n_match",)).drop("label")
    dates = profiles.select(F.collect_set("as_of")).scalar()
    every = cohorts.select("cohort_id", "label", F.explode(dates).alias("as_of"))
    so_far = Window.partitionBy("cohort_id").orderBy("as_of")
    counts = every.join(arrived, ["cohort_id", "as_of"], "left").select(
        "cohort_id", "label", "as_of",
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("long").alias(c) for c in ("n_match", "n_total")],
    )
    return counts.withColumn("fraction", fraction(F.col("n_match"), F.col("n_total")))


def report_as_of(spark: SparkSession, data_dir: str, manner: str = "3") -> DataFrame:
    """Per five-field cohort and load date: the share whose manner contains ``manner`` as it stood then."""
    return shares_as_of(death_records(spark, data_dir), five_field_cohorts(spark, data_dir), contains_text("manner", manner))


# ------------------------------------------------------------------ safe to publish

def publishable_table(counts: DataFrame, by: str, row: str, column: str, smallest: int = SMALLEST_PUBLISHED) -> DataFrame:
    """A table of ``n`` by ``row`` and ``column`` with totals for each ``by``, small counts hidden.

    All combinations of the codes that occur appear; null stands for all.
    Which further counts are hidden is decided for each table on its own, over
    its codes.
    """

    def hide(counts: pd.DataFrame) -> pd.DataFrame:
        table = counts.pivot(index=row, columns=column, values="n").fillna(0).astype(int)
        rows, columns = [*table.index, None], [*table.columns, None]
        full = np.pad(table.to_numpy(), ((0, 1), (0, 1)))
        full[-1] = full.sum(axis=0)
        full[:, -1] = full.sum(axis=1)
        cells = {(r, c): int(n) for (r, c), n in np.ndenumerate(full)}
        totals = {(r, c) for r, c in cells if rows[r] is None or columns[c] is None}
        hidden = hidden_counts(cells, totals, smallest)
        out = [(rows[r], columns[c], None if (r, c) in hidden else n) for (r, c), n in cells.items()]
        return pd.DataFrame(out, columns=[row, column, "n"]).astype("Int64").assign(**{by: counts[by].iloc[0]})

    return counts.groupBy(by).applyInPandas(hide, f"{by} int, {row} int, {column} int, n long")


def publishable_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly deaths by race and 39-bin cause in which no count below ``SMALLEST_PUBLISHED`` can be worked out."""
    coded = death_records(spark, data_dir).where("race is not null and cause_bin_39 is not null")
    deaths = distinct_deaths(coded, "data_year", "race", F.col("cause_bin_39").alias("cause_bin"))
    counts = deaths.groupBy("data_year", "race", "cause_bin").agg(F.count(F.lit(1)).alias("n"))
    return publishable_table(counts, "data_year", "race", "cause_bin")


# ------------------------------------------------------------------ change points

def level_stretches(series: np.ndarray) -> list[tuple[int, int]]:
    """The stretches of nearly constant level (first month, months) that a series of counts is made of.

    They maximise the Poisson likelihood less ``ln(months)`` for each change.
    Of equal scores fewer stretches win, then earlier changes.
    """
    months = len(series)
    total = np.concatenate(([0], np.cumsum(series)))
    # From the end: the best score from each month on, its number of stretches and the end of the first one.
    best, parts, ends = np.zeros(months + 1), np.zeros(months + 1, int), np.zeros(months + 1, int)
    for start in range(months - 1, -1, -1):
        end = np.arange(start + 1, months + 1)
        n = total[end] - total[start]
        fit = n * np.log(np.where(n > 0, n, 1) / (end - start))
        scores = fit + best[end] - np.where(end < months, math.log(months), 0.0)
        near = np.flatnonzero(scores >= scores.max() - 1e-9 * max(1.0, abs(scores.max())))
        first = near[np.lexsort((end[near], parts[end[near]]))[0]]
        best[start], parts[start], ends[start] = scores[first], parts[end[first]] + 1, end[first]
    out, at = [], 0
    while at < months:
        out.append((at, int(ends[at] - at)))
        at = int(ends[at])
    return out


def cause_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 39-bin cause: the stretches of months between which the number of deaths shifted to a new level."""
    records = death_records(spark, data_dir)
    first_year, last_year = records.agg(F.min("data_year"), F.max("data_year")).first()
    dated = records.where("cause_bin_39 is not null and month_of_death between 1 and 12")
    month = ((F.col("data_year") - F.lit(first_year)) * 12 + F.col("month_of_death") - 1).alias("month")
    counts = distinct_deaths(dated, F.col("cause_bin_39").alias("cause_bin"), month).groupBy("cause_bin", "month").agg(
        F.count(F.lit(1)).alias("n")
    )

    def split(counts: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(12 * (last_year - first_year + 1), dtype=np.int64)
        series[counts["month"]] = counts["n"]
        rows = [
            (counts["cause_bin"].iloc[0], pos, first_year + at // 12, at % 12 + 1, length, int(n := series[at : at + length].sum()), n / length)
            for pos, (at, length) in enumerate(level_stretches(series), 1)
        ]
        return pd.DataFrame(rows, columns=["cause_bin", "pos", "from_year", "from_month", "n_months", "n", "level"])

    return counts.groupBy("cause_bin").applyInPandas(
        split, "cause_bin int, pos int, from_year int, from_month int, n_months int, n long, level double"
    )


# ------------------------------------------------------------------ intervals

def cohort_share_intervals(spark: SparkSession, data_dir: str, manner: str = "1", redraws: int = REDRAWS) -> DataFrame:
    """Per four-field cohort: its age-adjusted share of a manner, and the range that chance alone explains.

    All deaths are redrawn with replacement ``redraws`` times. Deaths alike in
    age bin, cohorts and manner are interchangeable, so a redraw is one
    multinomial draw over those profiles; their number depends on the codes
    only, and they travel to the tasks that redraw. Redraws are seeded, so
    reruns agree.
    """
    masks = ["sex", "_age_mask", "_race_mask", "_edu_mask", "age_bin_27"]
    hit = F.coalesce(equals_text("manner", manner), F.lit(False)).alias("_hit")
    aged = death_records(spark, data_dir).where(F.col("age_bin_27") != AGE_NOT_STATED)
    deaths = distinct_deaths(aged, "sex", "age_bin_27", *coh.band_masks(), hit)
    profiles = checkpointed(deaths.groupBy(*masks, "_hit").agg(F.count(F.lit(1)).alias("_n")))
    cohorts = four_field_cohorts(spark, data_dir)
    in_cohorts = coh.join_members(profiles, cohorts).groupBy(*masks, "_hit", "_n").agg(F.array_sort(F.collect_set("cohort_id")).alias("cohorts"))
    outside = profiles.join(in_cohorts, [*masks, "_hit"], "left_anti").withColumn("cohorts", F.array().cast("array<long>"))
    alike = in_cohorts.unionByName(outside.select(in_cohorts.columns)).groupBy("age_bin_27", "_hit", "cohorts").agg(F.sum("_n").alias("n"))
    cells = sorted(tuple(r) for r in alike.collect())
    ids = sorted({c for cell in cells for c in cell[2]})
    place = {c: i for i, c in enumerate(ids)}
    age, match = (np.array([cell[i] for cell in cells], dtype=int) for i in (0, 1))
    n = np.array([cell[3] for cell in cells], dtype=np.int64)
    pairs = np.array([(i, place[c]) for i, cell in enumerate(cells) for c in cell[2]], dtype=int).reshape(-1, 2)
    bins = int(age.max(initial=0)) + 1

    def adjusted(counts: np.ndarray) -> np.ndarray:
        """The adjusted share of every cohort; not a number without members."""
        weight = np.bincount(age, counts, bins)
        at, own = pairs[:, 1] * bins + age[pairs[:, 0]], counts[pairs[:, 0]]
        members, hits = (np.bincount(at, w, len(ids) * bins).reshape(-1, bins) for w in (own, own * match[pairs[:, 0]]))
        share = np.divide(hits, members, out=np.zeros_like(hits), where=members > 0)
        covered = (members > 0) @ weight
        return np.divide(share @ weight, covered, out=np.full(len(ids), np.nan), where=covered > 0)

    def redraw(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for number in part["id"]:
                rng = np.random.default_rng([SEED, int(number)])
                shares = adjusted(rng.multinomial(n.sum(), n / n.sum()))
                yield pd.DataFrame({"cohort_id": ids, "share": shares}).dropna()

    schema = "cohort_id long, adjusted double"
    now = spark.createDataFrame(list(zip(ids, adjusted(n).tolist(), strict=True)), schema) if ids else spark.createDataFrame([], schema)
    draws = spark.range(redraws if ids else 0).mapInPandas(redraw, "cohort_id long, share double")
    # Bounds are drawn values: of shares that jump, a value in between would lie beyond none of them.
    bounds = draws.groupBy("cohort_id").agg(*[
        F.expr(f"percentile_disc({p}) within group (order by share)").alias(name) for p, name in ((0.025, "lower"), (0.975, "upper"))
    ])
    return cohorts.select("cohort_id", "label").join(now, "cohort_id", "left").join(bounds, "cohort_id", "left")


# ------------------------------------------------------------------ weights

def raking_factors(complete: list[np.ndarray], n: np.ndarray, targets: list[np.ndarray], total: float) -> list[np.ndarray]:
    """One factor per value of each attribute, so that weighted counts meet the target shares.

    ``complete`` holds, per attribute, the value number of each profile, ``n``
    the profiles' deaths. Attributes are fitted in turn until all targets hold
    together (iterative proportional fitting).
    """
    factors = [np.ones(len(t)) for t in targets]
    for _ in range(RAKING_ROUNDS):
        worst = 0.0
        for values, factor, target in zip(complete, factors, targets, strict=True):
            weight = n * math.prod(f[v] for f, v in zip(factors, complete, strict=True))
            gap = target * total / np.bincount(values, weight, len(target))
            worst = max(worst, float(np.abs(gap - 1).max()))
            factor *= gap
        if worst < RAKING_ERROR:
            break
    return factors


def raked_weights(deaths: DataFrame, attributes: tuple[str, ...]) -> DataFrame:
    """Every death without a null attribute (``record_id``) and a weight that makes them stand for all deaths.

    ``deaths`` has one row per death. Only the counts per combination of codes
    and the factors, one for each code, pass through the driver.
    """
    deaths = checkpointed(deaths.select("record_id", *attributes))
    profiles = deaths.groupBy(*attributes).agg(F.count(F.lit(1)).alias("n")).toPandas()
    whole = profiles.dropna(subset=list(attributes))
    values = {a: sorted(whole[a].unique()) for a in attributes}
    numbers = [whole[a].map({v: i for i, v in enumerate(values[a])}).to_numpy(dtype=int) for a in attributes]
    stated = [profiles.groupby(a)["n"].sum().reindex(values[a]).to_numpy(dtype=float) for a in attributes]
    factors = raking_factors(numbers, whole["n"].to_numpy(dtype=float), [s / s.sum() for s in stated], float(profiles["n"].sum()))
    weighted = deaths.dropna(subset=list(attributes))
    for attribute, factor in zip(attributes, factors, strict=True):
        kind = deaths.schema[attribute].dataType
        as_stored = str if isinstance(kind, T.StringType) else int
        table = deaths.sparkSession.createDataFrame(
            [(as_stored(v), float(f)) for v, f in zip(values[attribute], factor, strict=True)],
            T.StructType([T.StructField(attribute, kind), T.StructField(f"_{attribute}", T.DoubleType())]),
        )
        weighted = weighted.join(F.broadcast(table), attribute)
    return weighted.select("record_id", math.prod(F.col(f"_{a}") for a in attributes).alias("weight"))


def raked_death_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully coded deaths, weighted to the make-up of all deaths by sex, marital status, race, age and education."""
    return raked_weights(death_records(spark, data_dir).select("record_id", *DEMOGRAPHICS).distinct(), DEMOGRAPHICS)


# ------------------------------------------------------------------ typical groups

def latent_death_profiles(spark: SparkSession, data_dir: str, profiles: int = 6) -> DataFrame:
    """The typical groups of deaths by the codes that occur together."""
    deaths = death_records(spark, data_dir).select("record_id", *PROFILE_CODES).distinct()
    return latent_classes(deaths, PROFILE_CODES, profiles)
