"""Reports over demographic cohorts defined in cohort files.

A cohort file lists one cohort per line: five fields (label, age band, race
group, education, sex) or four (no age band). The usable lines form a small
cohort table that is broadcast after a row-count check; the record side is
reduced to band masks and aggregated before it meets the cohorts, so every
report is one scan of ``death_records`` whatever the number of cohorts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalrecs.functions.text import contains_text, equals_text
from vitalrecs.operators import cohorts as coh
from vitalrecs.operators.counts import fraction, share_of_total
from vitalrecs.operators.filters import filter_year
from vitalrecs.operators.ordering import count_desc_then_key, with_positions
from vitalrecs.sources.tables import death_records, read_table


def five_field_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return coh.cohort_table(read_table(spark, data_dir, "cohorts_five"), with_age=True)


def four_field_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return coh.cohort_table(read_table(spark, data_dir, "cohorts_four"), with_age=False)


def parse_cohort_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both cohort files as one validated table, one row per non-blank line."""
    five = coh.parse_cohort_lines(read_table(spark, data_dir, "cohorts_five"), with_age=True, file_label="five")
    four = coh.parse_cohort_lines(read_table(spark, data_dir, "cohorts_four"), with_age=False, file_label="four")
    return five.unionByName(four).select(*coh.COHORT_COLUMNS)


def tag_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (record, five-field cohort) membership; overlapping cohorts give several pairs."""
    return coh.tag_cohorts(death_records(spark, data_dir), five_field_cohorts(spark, data_dir))


def tag_cohorts_no_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (record, four-field cohort) membership."""
    return coh.tag_cohorts(death_records(spark, data_dir), four_field_cohorts(spark, data_dir))


def cohort_probability_of(records: DataFrame, cohorts: DataFrame, event) -> DataFrame:
    """Per cohort (all of them, empty ones with zeros): members meeting ``event`` over members."""
    totals = coh.cohort_totals(records, cohorts, flags={"n_match": event})
    full = coh.with_all_cohorts(totals, cohorts, ("n_match", "n_total"))
    return full.select(
        "cohort_id", "label", "n_match", "n_total",
        fraction(F.col("n_match"), F.col("n_total")).alias("fraction"),
    )


def cohort_probability(spark: SparkSession, data_dir: str, manner: str = "3") -> DataFrame:
    """Per five-field cohort: the share of members whose manner contains ``manner``."""
    return cohort_probability_of(
        death_records(spark, data_dir), five_field_cohorts(spark, data_dir), contains_text("manner", manner)
    )


def cohort_probability_by_year(
    spark: SparkSession, data_dir: str, year: int | None = 2009, manner: str = "1"
) -> DataFrame:
    """Per four-field cohort within one data year: the share of members whose manner equals ``manner``.

    ``year`` narrows both counts; ``None`` or ``-1`` counts every year.
    """
    records = filter_year(death_records(spark, data_dir), year)
    return cohort_probability_of(records, four_field_cohorts(spark, data_dir), equals_text("manner", manner))


def cohort_probability_all_years(spark: SparkSession, data_dir: str, manner: str = "1") -> DataFrame:
    """Per four-field cohort and every data year present: the share of members with the exact manner.

    Cohort-year pairs without members appear with zeros; the year list is a
    scalar subquery over the records, expanded onto the small cohort table.
    """
    records = death_records(spark, data_dir)
    cohorts = four_field_cohorts(spark, data_dir)
    totals = coh.cohort_totals(records, cohorts, keys=("data_year",), flags={"n_match": equals_text("manner", manner)})
    years = records.select(F.array_sort(F.collect_set("data_year"))).scalar()
    grid = cohorts.select("cohort_id", "label", F.explode(years).alias("data_year"))
    right = totals.select(
        F.col("cohort_id").alias("_cid"), F.col("data_year").alias("_yr"), "n_match", "n_total"
    )
    joined = grid.join(
        right, (F.col("cohort_id") == F.col("_cid")) & (F.col("data_year") == F.col("_yr")), "left"
    )
    n_match = F.coalesce(F.col("n_match"), F.lit(0)).cast("long")
    n_total = F.coalesce(F.col("n_total"), F.lit(0)).cast("long")
    return joined.select(
        "cohort_id", "label", "data_year",
        n_match.alias("n_match"), n_total.alias("n_total"), fraction(n_match, n_total).alias("fraction"),
    )


def cohort_manner_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per five-field cohort and manner value among its members: the share with exactly that manner."""
    totals = coh.cohort_totals(
        death_records(spark, data_dir), five_field_cohorts(spark, data_dir), keys=("manner",)
    )
    counts = totals.select("cohort_id", "label", "manner", F.col("n_total").alias("n_match"))
    members = counts.groupBy("cohort_id").agg(F.sum("n_match").alias("n_total"))
    joined = counts.join(members, "cohort_id", "inner")
    return joined.select(
        "cohort_id", "label", "manner", "n_match", "n_total",
        fraction(F.col("n_match"), F.col("n_total")).alias("fraction"),
    )


def cohort_manner_matrix_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per five-field cohort, data year and manner among its members that year: the share with that manner.

    Follows a cohort's composition over time; shares of a cohort-year sum to 1.
    """
    totals = coh.cohort_totals(
        death_records(spark, data_dir), five_field_cohorts(spark, data_dir), keys=("data_year", "manner")
    )
    counts = totals.select("cohort_id", "label", "data_year", "manner", F.col("n_total").alias("n_match"))
    members = counts.groupBy(F.col("cohort_id").alias("_cid"), F.col("data_year").alias("_yr")).agg(
        F.sum("n_match").alias("n_total")
    )
    joined = counts.join(members, (F.col("cohort_id") == F.col("_cid")) & (F.col("data_year") == F.col("_yr")))
    return joined.select(
        "cohort_id", "label", "data_year", "manner", "n_match", "n_total",
        fraction(F.col("n_match"), F.col("n_total")).alias("fraction"),
    )


def _cause_ranking(records: DataFrame, cohorts: DataFrame, keys: tuple[str, ...], granularity: int = 39) -> DataFrame:
    bin_name = f"cause_bin_{granularity}"
    totals = coh.cohort_totals(records, cohorts, keys=(*keys, bin_name))
    counts = totals.select("cohort_id", "label", *keys, F.col(bin_name).alias("cause_bin"), F.col("n_total").alias("n"))
    shared = share_of_total(counts, ["cohort_id", *keys])
    return with_positions(shared, count_desc_then_key("n", "cause_bin"), within=("cohort_id", *keys))


def cause_ranking_by_cohort(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Per four-field cohort: each 39-bin cause's count, share of the cohort and rank (optionally one year)."""
    records = filter_year(death_records(spark, data_dir), year)
    ranked = _cause_ranking(records, four_field_cohorts(spark, data_dir), ())
    return ranked.select("cohort_id", "label", "cause_bin", "n", "fraction", "pos")


def cause_ranking_by_cohort_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per four-field cohort and data year: each 39-bin cause's count, share and rank."""
    ranked = _cause_ranking(death_records(spark, data_dir), four_field_cohorts(spark, data_dir), ("data_year",))
    return ranked.select("cohort_id", "label", "data_year", "cause_bin", "n", "fraction", "pos")


def _pairs(sets: DataFrame) -> DataFrame:
    pair = F.expr(
        "explode(flatten(transform(sequence(1, size(cohorts) - 1), "
        "i -> transform(slice(cohorts, i + 1, size(cohorts)), "
        "b -> named_struct('cohort_a', element_at(cohorts, i), 'cohort_b', b)))))"
    )
    return sets.where(F.size("cohorts") >= 2).select(pair.alias("p"), "n").select("p.*", "n")


def cohort_overlap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of five-field cohorts sharing members: how many rows belong to both.

    Rows are first reduced to the distinct sets of cohorts they belong to,
    with a row count per set; pairs are drawn from those few sets, never per
    row.
    """
    sets = coh.membership_profiles(death_records(spark, data_dir), five_field_cohorts(spark, data_dir))
    pairs = _pairs(sets)
    return pairs.groupBy("cohort_a", "cohort_b").agg(F.sum("n").alias("n_both"))


def cohort_match_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows fall in 0, 1, 2, ... five-field cohorts."""
    sets = coh.membership_profiles(death_records(spark, data_dir), five_field_cohorts(spark, data_dir))
    return sets.groupBy(F.size("cohorts").cast("int").alias("n_cohorts")).agg(F.sum("n").alias("n"))
