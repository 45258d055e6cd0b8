"""Reports over the typed death record table.

Each function takes a session and the folder holding the tables and returns a
DataFrame; the defaults are the mortality questions the reports answer
(manner ``2`` is suicide, ``3`` homicide). Each is one scan of
``death_records`` with column pruning and filter pushdown, one partial and
final aggregate, and -- for rankings -- a distributed position step over the
aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalrecs.functions.text import contains_text, equals_text, text_match
from vitalrecs.operators import filters as flt
from vitalrecs.operators.counts import conditional_ratio, count_by_key as _count_by_key
from vitalrecs.operators.counts import count_where as _count_where
from vitalrecs.operators.counts import share_of_total as _share_of_total
from vitalrecs.operators.ordering import count_desc_then_key, key_order, with_positions
from vitalrecs.schema import CAUSE_GRANULARITIES, DEATH_RECORD_COLUMNS
from vitalrecs.sources.tables import death_records


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return death_records(spark, data_dir)


# ------------------------------------------------------------------ filters

def filter_contains(spark: SparkSession, data_dir: str, sex: str = "M", manner: str = "2") -> DataFrame:
    """Rows whose sex contains ``sex`` and whose manner contains ``manner`` (substring match)."""
    return flt.filter_contains(_records(spark, data_dir), {"sex": sex, "manner": manner})


def filter_equals(spark: SparkSession, data_dir: str, sex: str = "M", manner: str = "3") -> DataFrame:
    """Rows whose sex and manner equal the keys exactly."""
    return flt.filter_equals(_records(spark, data_dir), {"sex": sex, "manner": manner})


def filter_year(spark: SparkSession, data_dir: str, year: int = 2009) -> DataFrame:
    """Rows of one data year; ``-1`` keeps every year."""
    return flt.filter_year(_records(spark, data_dir), year)


def filter_age_band(spark: SparkSession, data_dir: str, band: str = "old") -> DataFrame:
    """Rows whose 27-bin age code lies in the named age band."""
    return flt.filter_age_band(_records(spark, data_dir), band)


def filter_race_group(spark: SparkSession, data_dir: str, group: str = "hispanic") -> DataFrame:
    """Rows in the named race group."""
    return flt.filter_race_group(_records(spark, data_dir), group)


def filter_education(spark: SparkSession, data_dir: str, level: str = "higherEdu") -> DataFrame:
    """Rows with the named education level across both coding revisions."""
    return flt.filter_education(_records(spark, data_dir), level)


def filter_cohort_with_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of the five-field cohort old, white, no higher education, male."""
    return flt.filter_cohort(_records(spark, data_dir), "white", "noHigherEdu", "M", age_band="old")


def filter_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of the four-field cohort white, higher education, female."""
    return flt.filter_cohort(_records(spark, data_dir), "white", "higherEdu", "F")


def select_cause_bin(spark: SparkSession, data_dir: str, granularity: int = 113) -> DataFrame:
    """Each row's record id and its cause at the chosen granularity."""
    flt.check_granularity(granularity)
    return flt.select_cause_bin(_records(spark, data_dir), granularity)


# ------------------------------------------------------------------ counts and ratios

def count_by_key(spark: SparkSession, data_dir: str, key: str = "marital_status") -> DataFrame:
    """Rows per stored value of one column; NULL is a value."""
    return _count_by_key(_records(spark, data_dir), key)


def count_where(spark: SparkSession, data_dir: str, manner: str = "2") -> DataFrame:
    """The number of rows whose manner equals ``manner`` exactly."""
    return _count_where(_records(spark, data_dir), equals_text("manner", manner))


def join_counts(spark: SparkSession, data_dir: str, key: str = "marital_status", manner: str = "2") -> DataFrame:
    """Per key value: subset rows (manner contains the key) paired with all rows.

    Both counts come from one conditional aggregate; keeping the values with a
    subset row is the inner pairing of the two count tables.
    """
    out = conditional_ratio(_records(spark, data_dir), key, contains_text("manner", manner))
    return out.select(key, "n_match", "n_total")


def manner_rate_by_category(
    spark: SparkSession,
    data_dir: str,
    category: str = "marital_status",
    manner: str = "2",
    match: str = "contains",
    keep_zero: bool = False,
) -> DataFrame:
    """Per category value: the share of its deaths whose manner contains (or equals) ``manner``.

    Values without a matching death are left out unless ``keep_zero``.
    """
    hit = text_match("manner", manner, match)
    return conditional_ratio(_records(spark, data_dir), category, hit, keep_zero=keep_zero)


def suicide_rate_by_sex(
    spark: SparkSession, data_dir: str, key: str = "edu_2003", manner: str = "2", match: str = "contains"
) -> DataFrame:
    """Per sex block (sex contains M, sex contains F) and key: the share whose manner contains ``manner``.

    One aggregate per key value counts both blocks; the blocks are then
    unpivoted from the aggregated rows, so no record row is duplicated.
    """
    records = _records(spark, data_dir)
    is_m = contains_text("sex", "M")
    is_f = contains_text("sex", "F")
    hit = text_match("manner", manner, match)
    agg = records.groupBy(key).agg(
        F.count_if(is_m).alias("m_total"),
        F.count_if(is_m & hit).alias("m_match"),
        F.count_if(is_f).alias("f_total"),
        F.count_if(is_f & hit).alias("f_match"),
    )
    blocks = agg.select(
        key,
        F.inline(
            F.array(
                F.struct(F.lit("M").alias("sex"), F.col("m_match").alias("n_match"), F.col("m_total").alias("n_total")),
                F.struct(F.lit("F").alias("sex"), F.col("f_match").alias("n_match"), F.col("f_total").alias("n_total")),
            )
        ),
    ).where(F.col("n_match") > 0)
    return blocks.select(
        "sex", key, "n_match", "n_total",
        (F.col("n_match").cast("double") / F.col("n_total")).alias("fraction"),
    )


def attribute_share_by_bin(
    spark: SparkSession,
    data_dir: str,
    attribute: str = "marital_status",
    attribute_key: str = "D",
    bin_column: str = "age_bin_27",
    manner: str = "2",
    sex: str = "M",
    match: str = "contains",
) -> DataFrame:
    """Among deaths whose sex and manner match the keys: per bin, the share whose attribute contains its key."""
    records = _records(spark, data_dir)
    base = records.where(text_match("sex", sex, match) & text_match("manner", manner, match))
    return conditional_ratio(base, bin_column, contains_text(attribute, attribute_key))


def two_attribute_count_by_bin(
    spark: SparkSession,
    data_dir: str,
    attributes: dict[str, str] | None = None,
    bin_column: str = "age_bin_27",
    manner: str = "2",
    sex: str = "M",
) -> DataFrame:
    """Per bin: deaths matching sex, manner and two attribute substrings (race as decimal text)."""
    attributes = attributes or {"marital_status": "D", "race": "1"}
    records = _records(spark, data_dir)
    tests = [contains_text("sex", sex), contains_text("manner", manner)]
    tests += [contains_text(F.col(c).cast("string"), k) for c, k in attributes.items()]
    return _count_by_key(records.where(flt.all_of(tests)), bin_column)


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per data year and 39-bin cause: the count and its share of the year's rows."""
    counts = _count_by_key(_records(spark, data_dir), ["data_year", "cause_bin_39"])
    return _share_of_total(counts, "data_year")


CATEGORY_COLUMNS = ("sex", "marital_status", "race", "edu_2003", "age_bin_27", "data_year")


def manner_rate_all_categories(
    spark: SparkSession, data_dir: str, categories: tuple[str, ...] = CATEGORY_COLUMNS, manner: str = "2"
) -> DataFrame:
    """The manner share per value of each category column, as one long table from one scan.

    A grouping set per category makes Spark expand each row once per category
    inside the scan stage and aggregate them all in one pass.
    """
    records = _records(spark, data_dir).select(
        *[F.col(c).cast("string").alias(c) for c in categories],
        contains_text("manner", manner).alias("_hit"),
    )
    agg = records.groupingSets([[c] for c in categories], *categories).agg(
        F.count_if("_hit").alias("n_match"),
        F.count(F.lit(1)).alias("n_total"),
        *[F.grouping(c).alias(f"_g_{c}") for c in categories],
    )
    category = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for c in reversed(categories):
        category = F.when(F.col(f"_g_{c}") == 0, F.lit(c)).otherwise(category)
        value = F.when(F.col(f"_g_{c}") == 0, F.col(c)).otherwise(value)
    out = agg.where(F.col("n_match") > 0)
    return out.select(
        category.alias("category"), value.alias("value"), "n_match", "n_total",
        (F.col("n_match").cast("double") / F.col("n_total")).alias("fraction"),
    )


# ------------------------------------------------------------------ rankings

def _male(records: DataFrame, sex: str = "M") -> DataFrame:
    return records.where(equals_text("sex", sex))


def cause_ranking(spark: SparkSession, data_dir: str, granularity: int = 113, year: int | None = None) -> DataFrame:
    """Male deaths per cause bin with count, share and rank (largest first, ties by bin, NULL last)."""
    bin_col = flt.cause_bin_column(granularity)
    male = flt.filter_year(_male(_records(spark, data_dir)), year)
    counts = male.groupBy(bin_col.alias("cause_bin")).agg(F.count(F.lit(1)).alias("n"))
    shared = _share_of_total(counts, ())
    return with_positions(shared, count_desc_then_key("n", "cause_bin"))


def cause_ranking_all_granularities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Male deaths ranked by cause at 39, 113 and 352 bins, from one scan with grouping sets."""
    cols = [f"cause_bin_{g}" for g in CAUSE_GRANULARITIES]
    male = _male(_records(spark, data_dir)).select(*cols)
    agg = male.groupingSets([[c] for c in cols], *cols).agg(
        F.count(F.lit(1)).alias("n"), *[F.grouping(c).alias(f"_g_{c}") for c in cols]
    )
    granularity = F.lit(None).cast("int")
    cause_bin = F.lit(None).cast("int")
    for g, c in zip(CAUSE_GRANULARITIES, cols):
        granularity = F.when(F.col(f"_g_{c}") == 0, F.lit(g)).otherwise(granularity)
        cause_bin = F.when(F.col(f"_g_{c}") == 0, F.col(c)).otherwise(cause_bin)
    counts = agg.select(granularity.alias("granularity"), cause_bin.alias("cause_bin"), "n")
    shared = _share_of_total(counts, "granularity")
    return with_positions(shared, count_desc_then_key("n", "cause_bin"), within=("granularity",))


def cause_ranking_per_year(
    spark: SparkSession, data_dir: str, first_year: int = 2005, last_year: int = 2012, granularity: int = 113
) -> DataFrame:
    """For each data year in the range: male deaths per cause bin with count, share and rank."""
    bin_col = flt.cause_bin_column(granularity)
    male = _male(_records(spark, data_dir)).where(F.col("data_year").between(first_year, last_year))
    counts = male.groupBy("data_year", bin_col.alias("cause_bin")).agg(F.count(F.lit(1)).alias("n"))
    shared = _share_of_total(counts, "data_year")
    ranked = with_positions(shared, count_desc_then_key("n", "cause_bin"), within=("data_year",))
    return ranked.select("data_year", "cause_bin", "n", "fraction", "pos")


def count_by_month(spark: SparkSession, data_dir: str, manner: str = "3") -> DataFrame:
    """Deaths of one exact manner per month of death, numbered in month order."""
    hits = _records(spark, data_dir).where(equals_text("manner", manner))
    return with_positions(_count_by_key(hits, "month_of_death"), key_order("month_of_death"))


def count_by_weekday(spark: SparkSession, data_dir: str, manner: str = "3") -> DataFrame:
    """Deaths of one exact manner per weekday code, numbered in code order."""
    hits = _records(spark, data_dir).where(equals_text("manner", manner))
    return with_positions(_count_by_key(hits, "day_of_week"), key_order("day_of_week"))


def calendar_counts_by_manner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per month and per weekday for every stored manner value, from one scan."""
    records = _records(spark, data_dir).select("manner", "month_of_death", "day_of_week")
    agg = records.groupingSets(
        [["manner", "month_of_death"], ["manner", "day_of_week"]], "manner", "month_of_death", "day_of_week"
    ).agg(F.count(F.lit(1)).alias("n"), F.grouping("month_of_death").alias("_gm"))
    monthly = F.col("_gm") == 0
    return agg.select(
        "manner",
        F.when(monthly, F.lit("month")).otherwise(F.lit("weekday")).alias("report"),
        F.when(monthly, F.col("month_of_death")).otherwise(F.col("day_of_week")).alias("key"),
        "n",
    )


def sort_by_count(spark: SparkSession, data_dir: str, key: str = "cause_code") -> DataFrame:
    """Counts per stored value, numbered by count descending, ties by value ascending, NULL last."""
    return with_positions(_count_by_key(_records(spark, data_dir), key), count_desc_then_key("n", key))


def sort_by_key(spark: SparkSession, data_dir: str, key: str = "age_bin_27") -> DataFrame:
    """Counts per value, numbered by value ascending, NULL last."""
    return with_positions(_count_by_key(_records(spark, data_dir), key), key_order(key))


# ------------------------------------------------------------------ whole-table jobs

def deduplicated(records: DataFrame) -> DataFrame:
    """One row per distinct row; NULLs compare equal. Copies collapse in the map-side partial aggregate."""
    return records.dropDuplicates()


def dedupe_records(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Remove repeated deliveries and write the result as a table partitioned by data year."""
    from vitalrecs.storage import fresh_output_dir

    out = output_dir or fresh_output_dir(spark, "dedupe_records")
    # Group rows by year before writing so each year gets a few well-sized files.
    unique = deduplicated(_records(spark, data_dir)).hint("rebalance", "data_year")
    unique.write.mode("errorifexists").partitionBy("data_year").parquet(out)
    return spark.read.parquet(out).select(*DEATH_RECORD_COLUMNS)


def approx_cause_ranking(
    spark: SparkSession, data_dir: str, granularity: int = 352, min_share: float = 0.01, floor_share: float = 0.008
) -> DataFrame:
    """The leading causes of male deaths with estimated shares, from one bounded summary.

    Every bin with share >= ``min_share`` is listed, none below
    ``floor_share``, each share within 2% of the exact value.
    """
    from vitalrecs.operators.sketches import heavy_hitters

    bin_col = flt.cause_bin_column(granularity)
    male = _male(_records(spark, data_dir)).select(bin_col.alias("cause_bin"))
    hits = heavy_hitters(male, "cause_bin", min_share=min_share, floor_share=floor_share)
    return hits.select(F.col("value").cast("int").alias("cause_bin"), "fraction")


def kmeans_record_clusters(spark: SparkSession, data_dir: str, k: int = 8, seed: int = 7) -> DataFrame:
    """Each distinct record with a k-means cluster of its coded attributes, and the cluster's size.

    Age counts as a quantity, all other attributes as names, whose case and
    padding don't matter. An age bin of 27 means that no age was stated.
    """
    from vitalrecs.operators.clustering import kmeans_clusters

    texts = ["sex", "marital_status", "manner"]
    codes = [*texts, "edu_flag", "race", "hispanic_code", "cause_bin_39", "month_of_death", "day_of_week"]
    records = deduplicated(_records(spark, data_dir).select(
        "record_id", F.when(F.col("age_bin_27") != 27, F.col("age_bin_27")).alias("age_bin_27"),
        *[F.upper(F.trim(F.col(c))).alias(c) if c in texts else F.col(c) for c in codes],
    ))
    clusters = kmeans_clusters(records, k=k, seed=seed, columns=("age_bin_27",), codes=tuple(codes))
    # At most k rows, so no task has to gather a cluster.
    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clusters.join(F.broadcast(sizes), "cluster").select("record_id", "cluster", "cluster_size")


def record_copy_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records were delivered once, twice, ...: the size of the deduplication problem.

    Rows are grouped by ``record_id`` (partial aggregation collapses copies of
    a record inside each task, so a record delivered very often costs one row
    per task), then the per-record counts are counted.
    """
    per_record = _records(spark, data_dir).groupBy("record_id").agg(F.count(F.lit(1)).alias("copies"))
    return per_record.groupBy(F.col("copies").cast("int").alias("n_copies")).agg(
        F.count(F.lit(1)).alias("n_records")
    )


def late_record_audit(spark: SparkSession, data_dir: str, usual_delay_years: int = 1) -> DataFrame:
    """Per data year: deliveries, late deliveries and the longest delay, in calendar years.

    A delivery is late when it was loaded in a calendar year after
    ``data_year + usual_delay_years``. Late rows are why incremental reports
    keep no lateness cut-off. One scan, one partial and final aggregate.
    """
    delay = F.year("loaded_at") - F.col("data_year")
    records = _records(spark, data_dir).select("data_year", delay.alias("_delay"))
    agg = records.groupBy("data_year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_delay") > usual_delay_years).alias("n_late"),
        F.max("_delay").cast("int").alias("max_delay_years"),
    )
    return agg.select(
        "data_year", "n_rows", "n_late",
        (F.col("n_late").cast("double") / F.col("n_rows")).alias("late_share"),
        "max_delay_years",
    )


def manner_rate_by_category_per_year(
    spark: SparkSession, data_dir: str, category: str = "marital_status", manner: str = "2"
) -> DataFrame:
    """Per category value and data year: the share of deaths whose manner contains ``manner``.

    Follows a rate over time; one conditional aggregate on (value, year).
    Values and years without a matching death are left out.
    """
    out = conditional_ratio(_records(spark, data_dir), [category, "data_year"], contains_text("manner", manner))
    return out.select(category, "data_year", "n_match", "n_total", "fraction")
