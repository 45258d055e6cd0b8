"""Reports that compare groups of deaths fairly: adjusted, modelled or searched for.

Rows that share a ``record_id`` are copies of one death and count once. Every
report reads ``death_records`` once, removes the copies in one shuffle and
reduces the deaths to counts per combination of codes. Those profiles are
bounded by the codes in use, not by the number of deaths; they are
checkpointed, and all further steps work on them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalrecs.functions.text import contains_text, equals_text
from vitalrecs.operators import cohorts as coh
from vitalrecs.operators.counts import fraction, share_of_total
from vitalrecs.plans.cohort_reports import four_field_cohorts
from vitalrecs.sources.tables import death_records
from vitalrecs.storage import checkpointed

DEMOGRAPHICS = ("sex", "marital_status", "race", "age_bin_27", "edu_2003")
AGE_NOT_STATED = 27
USUAL_YEARS = 5


def distinct_deaths(records: DataFrame, *columns: Column | str) -> DataFrame:
    """The given columns of every death, copies removed."""
    return records.select("record_id", *columns).distinct().drop("record_id")


def demographic_profiles(records: DataFrame, manner: str) -> DataFrame:
    """Per combination of the demographic codes: deaths, and deaths whose manner contains ``manner``."""
    hit = F.coalesce(contains_text("manner", manner), F.lit(False)).alias("_hit")
    return distinct_deaths(records, *DEMOGRAPHICS, hit).groupBy(*DEMOGRAPHICS).agg(
        F.count_if("_hit").alias("n_match"), F.count(F.lit(1)).alias("n_total")
    )


# ------------------------------------------------------------------ risk model

def _certain_levels(profiles: DataFrame) -> list[tuple[str, str, float]]:
    """The attribute levels in which no death matches, or every one, with that chance."""
    levels = F.explode(F.array(*[
        F.struct(F.lit(c).alias("attribute"), F.col(f"_{c}").alias("level")) for c in DEMOGRAPHICS
    ])).alias("_l")
    counts = profiles.select(levels, "n_match", "n_total").groupBy("_l").agg(
        F.sum("n_match").alias("m"), F.sum("n_total").alias("n")
    )
    certain = counts.where("m = 0 or m = n").select("_l.*", F.when(F.col("m") > 0, 1.0).otherwise(0.0).alias("chance"))
    return [tuple(r) for r in certain.toLocalIterator()]


def fit_risk(profiles: DataFrame) -> DataFrame:
    """Add ``probability``, the chance of a match in a logistic model of the demographic codes.

    Each stored value, null included, has its own effect; effects add up on
    the log-odds scale. The likelihood has no finite maximum where a level has
    no match at all (or nothing else), so such levels get their limit, 0 or 1,
    and the model is fitted to the other profiles. The fit (iteratively
    reweighted least squares) sees one weighted row per profile.
    """
    coded = checkpointed(profiles.select(
        "*", *[F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("null")).alias(f"_{c}") for c in DEMOGRAPHICS]
    ))
    out, open_rows = [], coded
    while certain := _certain_levels(open_rows):
        chance = F.coalesce(*[F.when(F.col(f"_{c}") == level, F.lit(p)) for c, level, p in certain])
        judged = open_rows.withColumn("probability", chance)
        out.append(judged.where("probability is not null"))
        open_rows = judged.where("probability is null").drop("probability")
    if not open_rows.isEmpty():
        # An attribute with one level left says nothing that the intercept does not.
        varied = open_rows.agg(*[F.count_distinct(f"_{c}").alias(c) for c in DEMOGRAPHICS]).first()
        used = [c for c in DEMOGRAPHICS if varied[c] > 1]
        rows = open_rows.withColumn("_share", F.col("n_match") / F.col("n_total"))
        if used:
            model = Pipeline(stages=[
                StringIndexer(inputCols=[f"_{c}" for c in used], outputCols=[f"_{c}_index" for c in used]),
                OneHotEncoder(inputCols=[f"_{c}_index" for c in used], outputCols=[f"_{c}_level" for c in used]),
                VectorAssembler(inputCols=[f"_{c}_level" for c in used], outputCol="_features"),
                GeneralizedLinearRegression(
                    family="binomial", link="logit", featuresCol="_features", labelCol="_share",
                    weightCol="n_total", predictionCol="probability", maxIter=100, tol=1e-9,
                ),
            ]).fit(rows)
            out.append(model.transform(rows))
        else:
            overall = rows.agg(F.sum("n_match") / F.sum("n_total")).first()[0]
            out.append(rows.withColumn("probability", F.lit(overall)))
    columns = [*profiles.columns, "probability"]
    if not out:
        return coded.withColumn("probability", F.lit(None).cast("double")).select(*columns)
    return reduce(DataFrame.unionByName, [part.select(*columns) for part in out])


def manner_risk_model(spark: SparkSession, data_dir: str, manner: str = "2") -> DataFrame:
    """Per demographic profile: its deaths, those whose manner contains ``manner``, and the modelled chance.

    Thin profiles borrow from all others that share a code with them, where a
    plain share of a handful of deaths would say little.
    """
    return fit_risk(demographic_profiles(death_records(spark, data_dir), manner))


# ------------------------------------------------------------------ cohort search

def high_share_cohorts(profiles: DataFrame, min_percent: int = 1) -> DataFrame:
    """Every cohort of at least ``min_percent`` of all deaths whose share of matches exceeds the overall share.

    A cohort fixes one or more demographic codes; the free ones are null.
    Nulls in the data fix nothing. Comparisons are made on whole numbers.
    """
    profiles = checkpointed(profiles)
    matches, deaths = profiles.agg(F.sum("n_match"), F.sum("n_total")).first()
    fixed = [F.grouping(c).alias(f"_free_{c}") for c in DEMOGRAPHICS]
    cube = profiles.cube(*DEMOGRAPHICS).agg(
        F.sum("n_match").alias("n_match"), F.sum("n_total").alias("n_total"), *fixed
    )
    meant = reduce(Column.__and__, [(F.col(f"_free_{c}") == 1) | F.col(c).isNotNull() for c in DEMOGRAPHICS])
    some = reduce(Column.__or__, [F.col(f"_free_{c}") == 0 for c in DEMOGRAPHICS])
    wide = "decimal(38,0)"
    all_matches, all_deaths = (F.lit(n or 0).cast("decimal(18,0)") for n in (matches, deaths))
    found = cube.where(
        meant & some
        & (F.col("n_total").cast(wide) * 100 >= all_deaths * min_percent)
        & (F.col("n_match").cast("decimal(18,0)") * all_deaths > F.col("n_total").cast("decimal(18,0)") * all_matches)
    )
    share = fraction(F.col("n_match"), F.col("n_total"))
    overall = F.lit((matches or 0) / deaths if deaths else None).cast("double")
    return found.select(*DEMOGRAPHICS, "n_match", "n_total", share.alias("fraction"), (share / overall).alias("lift"))


def high_share_cohort_search(spark: SparkSession, data_dir: str, manner: str = "2") -> DataFrame:
    """The demographic cohorts in which a manner is more common than among all deaths."""
    return high_share_cohorts(demographic_profiles(death_records(spark, data_dir), manner))


# ------------------------------------------------------------------ excess deaths

def excess_deaths_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, month and 39-bin cause: deaths, and how far they lie above the mean of the years before.

    The usual level is the mean of the same month and cause over the
    ``USUAL_YEARS`` preceding years, or those since the first data year.
    """
    keys = ["data_year", "month_of_death", F.col("cause_bin_39").alias("cause_bin")]
    counts = checkpointed(
        distinct_deaths(death_records(spark, data_dir), *keys)
        .groupBy("data_year", "month_of_death", "cause_bin").agg(F.count(F.lit(1)).alias("n"))
    )
    first, last = counts.agg(F.min("data_year"), F.max("data_year")).first()
    dated = counts.where("month_of_death between 1 and 12 and cause_bin is not null")
    if first is None:
        years = F.array().cast("array<int>")
    else:
        years = F.sequence(F.lit(first), F.lit(last))
    grid = (
        dated.select("cause_bin").distinct()
        .select("cause_bin", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_of_death"))
        .select("*", F.explode(years).alias("data_year"))
    )
    full = grid.join(dated, ["data_year", "month_of_death", "cause_bin"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    before = Window.partitionBy("month_of_death", "cause_bin").orderBy("data_year").rowsBetween(-USUAL_YEARS, -1)
    # Only the first year has no year before it.
    usual = full.withColumn("expected", F.avg("n").over(before)).where("expected is not null")
    return usual.select(
        "data_year", "month_of_death", "cause_bin", "n", "expected", (F.col("n") - F.col("expected")).alias("excess")
    )


# ------------------------------------------------------------------ cohorts compared

def age_adjusted_cohort_probability(spark: SparkSession, data_dir: str, manner: str = "1") -> DataFrame:
    """Per four-field cohort: the plain share of members with the exact manner, and the age-adjusted one.

    The adjusted share weighs the cohort's share in each age bin by all deaths
    of that bin, over the bins in which the cohort has members.
    """
    hit = F.coalesce(equals_text("manner", manner), F.lit(False)).alias("_hit")
    aged = death_records(spark, data_dir).where(F.col("age_bin_27") != AGE_NOT_STATED)
    deaths = distinct_deaths(aged, "sex", "age_bin_27", *coh.band_masks(coh.STANDARD_BANDS), hit)
    profiles = checkpointed(
        deaths.groupBy("sex", "_age_mask", "_race_mask", "_edu_mask", "age_bin_27")
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if("_hit").alias("_n_match"))
    )
    cohorts = four_field_cohorts(spark, data_dir)
    members = coh.profile_totals(profiles, cohorts, ("age_bin_27",), ("n_match",))
    weights = profiles.groupBy("age_bin_27").agg(F.sum("_n").alias("_weight"))
    share = fraction(F.col("n_match"), F.col("n_total"))
    totals = members.join(weights, "age_bin_27").groupBy("cohort_id").agg(
        F.sum("n_match").alias("n_match"), F.sum("n_total").alias("n_total"),
        (F.sum(share * F.col("_weight")) / F.sum("_weight")).alias("adjusted"),
    )
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_match", "n_total")]
    return cohorts.select("cohort_id", "label").join(totals, "cohort_id", "left").select(
        "cohort_id", "label", *counts, share.alias("fraction"), "adjusted"
    )


def cohort_cause_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of four-field cohorts with members: how far their shares of the 39-bin causes overlap.

    1 for the same mix of causes, 0 for none in common. The result has a row
    for every pair of cohorts, so the work grows with the square of the cohort
    file, never with the deaths.
    """
    records = death_records(spark, data_dir).where("cause_bin_39 is not null")
    columns = ["sex", "age_bin_27", "race", "hispanic_code", "edu_flag", "edu_1989", "edu_2003", "cause_bin_39"]
    totals = coh.cohort_totals(distinct_deaths(records, *columns), four_field_cohorts(spark, data_dir), ("cause_bin_39",))
    shares = checkpointed(share_of_total(totals, "cohort_id", "n_total").select("cohort_id", "cause_bin_39", "fraction"))
    # One empty share under a key of its own lets cohorts without a common cause meet as well.
    empty = shares.select("cohort_id").distinct().select("cohort_id", F.lit(None).cast("int").alias("cause_bin_39"), F.lit(0.0).alias("fraction"))
    keyed = shares.unionByName(empty)
    a = keyed.select(F.col("cohort_id").alias("cohort_a"), F.col("cause_bin_39").alias("_a"), F.col("fraction").alias("_share_a"))
    b = keyed.select(F.col("cohort_id").alias("cohort_b"), F.col("cause_bin_39").alias("_b"), F.col("fraction").alias("_share_b"))
    met = a.join(b, F.col("_a").eqNullSafe(F.col("_b")) & (F.col("cohort_a") < F.col("cohort_b")))
    return met.groupBy("cohort_a", "cohort_b").agg(F.sum(F.least("_share_a", "_share_b")).alias("similarity"))
