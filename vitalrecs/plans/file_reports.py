"""Jobs over the raw delivered files: loads, ingest, quarantine and reports.

The raw files are stored as line tables (``file_name``, ``line_no``,
``line``): year-first 18-field files, 38-field files named by a separate
header file per data file, and long 116-plus-field files. Every job parses
lines with column expressions inside the scan stage, so parsing never leaves
the JVM and partitions like the input.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalrecs.functions.format import REPORT_HEADER, report_line
from vitalrecs.functions.text import contains_text, split_fields, strict_int, strip_one_cr
from vitalrecs.operators import cohorts as coh
from vitalrecs.operators.counts import conditional_ratio, share_of_total
from vitalrecs.operators.ordering import count_desc_then_key, key_order, with_positions
from vitalrecs.plans.cohort_reports import cohort_probability_of, five_field_cohorts, four_field_cohorts
from vitalrecs.schema import COLLEGE, KAGGLE, NBER
from vitalrecs.sources import headers as hdr
from vitalrecs.sources import ingest as ing
from vitalrecs.sources import layouts as lay
from vitalrecs.sources import recovery as rec
from vitalrecs.sources.reports import numbered, ranking_lines, write_scoped_reports, write_single_report
from vitalrecs.sources.export import export_lines
from vitalrecs.sources.tables import read_table
from vitalrecs.storage import fresh_output_dir

logger = logging.getLogger(__name__)


def college_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "college_lines")


def kaggle_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kaggle_lines")


def nber_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "nber_lines")


def kaggle_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kaggle_headers")


# ------------------------------------------------------------------ lenient loads

def _load(lines: DataFrame, layout, strict: bool) -> DataFrame:
    return lay.accepted_records(lines, layout) if strict else lay.load_layout(lines, layout)


def load_college_layout(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Type the year-first 18-field lines: leniently (one row per non-blank line), or only valid lines."""
    return _load(college_lines(spark, data_dir), COLLEGE, strict)


def load_kaggle_layout(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Type the 38-field lines by fixed positions, leniently or strictly."""
    return _load(kaggle_lines(spark, data_dir), KAGGLE, strict)


def load_nber_layout(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Type the long 116-plus-field lines by fixed positions, leniently or strictly."""
    return _load(nber_lines(spark, data_dir), NBER, strict)


def load_all_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three positional layouts in one typed table tagged by layout."""
    return lay.load_all_layouts(
        {
            "college": college_lines(spark, data_dir),
            "kaggle": kaggle_lines(spark, data_dir),
            "nber": nber_lines(spark, data_dir),
        }
    )


# ------------------------------------------------------------------ validation and ingest

def quarantine_malformed_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every year-first line failing strict validation, with its reason (blank, short, bad_int).

    The rejected lines are written, unchanged and beside their reasons, as
    Parquet to ``output_dir``.
    """
    out = output_dir or fresh_output_dir(spark, "quarantine")
    rejected = lay.quarantined_lines(college_lines(spark, data_dir), COLLEGE)
    rejected.select("file_name", "line_no", "reason", "line").write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("file_name", "line_no", "reason")


def records_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year-first file: lines read, loaded and rejected per reason."""
    return lay.load_audit(college_lines(spark, data_dir), COLLEGE)


def _ingest(spark: SparkSession, lines: DataFrame, layout, job: str, output_dir: str | None) -> DataFrame:
    out = output_dir or fresh_output_dir(spark, job)
    return ing.ingest_lines(lines, layout, out).typed


def ingest_college_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the year-first files into the typed table (partitioned by data year) with a quarantine."""
    return _ingest(spark, college_lines(spark, data_dir), COLLEGE, "ingest_college", output_dir)


def ingest_kaggle_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the 38-field files into the typed table with a quarantine."""
    return _ingest(spark, kaggle_lines(spark, data_dir), KAGGLE, "ingest_kaggle", output_dir)


def ingest_nber_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the long files into the typed table with a quarantine."""
    return _ingest(spark, nber_lines(spark, data_dir), NBER, "ingest_nber", output_dir)


def incremental_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_lines_per_commit: int = 500_000_000,
    max_commits: int | None = None,
) -> DataFrame:
    """Ingest the year-first files as they arrive, whole files in name order, resuming after a stop."""
    out = output_dir or fresh_output_dir(spark, "incremental_ingest")
    result = ing.incremental_ingest(
        college_lines(spark, data_dir), COLLEGE, out, max_lines_per_commit=max_lines_per_commit,
        max_commits=max_commits,
    )
    return result.typed


def convert_nber_to_export_csv(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Convert accepted long-file lines to 18-field export lines; rejected lines go to a quarantine.

    One parse writes every line once, partitioned by outcome; the export text
    files are then written from the accepted rows, one folder per source
    file, lines in source order.
    """
    out = output_dir or fresh_output_dir(spark, "convert_nber")
    # The export below sorts the accepted lines anyway, so the staging write skips its rebalance.
    staged = ing.ingest_lines(nber_lines(spark, data_dir), NBER, f"{out}/ingest", balance_files=False)
    converted = export_lines(staged.typed, keys=("file_name", "line_no"))
    ordered = converted.orderBy("file_name", "line_no")
    ordered.select("file_name", "line").write.mode("errorifexists").partitionBy("file_name").text(f"{out}/export")
    return converted


# ------------------------------------------------------------------ named-field files

def parse_header_file(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The field names and positions of every header file.

    Header files that repeat a name give no rows; they are written with the
    repeated names as Parquet to ``output_dir``, and logged if there are any.
    """
    headers, out = kaggle_headers(spark, data_dir), output_dir or fresh_output_dir(spark, "header_errors")
    hdr.header_errors(headers).write.mode("errorifexists").parquet(out)
    if not spark.read.parquet(out).isEmpty():
        logger.error("header files repeat field names, see %s", out)
    return hdr.parse_header_file(headers)


def scan_sidecar_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 38-field lines as text columns named by each file's own header."""
    return hdr.scan_sidecar_header(kaggle_lines(spark, data_dir), kaggle_headers(spark, data_dir))


def _named(spark: SparkSession, data_dir: str, names: list[str]) -> DataFrame:
    scanned = hdr.scan_sidecar_header(kaggle_lines(spark, data_dir), kaggle_headers(spark, data_dir), names)
    present = F.lit(True)
    for n in names:
        present = present & F.col(n).isNotNull()
    return scanned.where(present)


def suicide_by_sex_education_report(spark: SparkSession, data_dir: str, manner: str = "2") -> DataFrame:
    """Per sex block and raw 2003 education text: the share whose manner contains ``manner``."""
    rows = _named(spark, data_dir, ["Sex", "MannerOfDeath", "Education2003Revision"])
    is_m = contains_text("Sex", "M")
    is_f = contains_text("Sex", "F")
    hit = contains_text("MannerOfDeath", manner)
    agg = rows.groupBy(F.col("Education2003Revision").alias("edu_2003")).agg(
        F.count_if(is_m).alias("m_total"), F.count_if(is_m & hit).alias("m_match"),
        F.count_if(is_f).alias("f_total"), F.count_if(is_f & hit).alias("f_match"),
    )
    blocks = agg.select(
        "edu_2003",
        F.inline(F.array(
            F.struct(F.lit("M").alias("sex"), F.col("m_match").alias("n_match"), F.col("m_total").alias("n_total")),
            F.struct(F.lit("F").alias("sex"), F.col("f_match").alias("n_match"), F.col("f_total").alias("n_total")),
        )),
    ).where(F.col("n_match") > 0)
    return blocks.select(
        "sex", "edu_2003", "n_match", "n_total",
        (F.col("n_match").cast("double") / F.col("n_total")).alias("fraction"),
    )


def divorced_male_suicide_age_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among male lines whose manner contains 2: per raw 27-bin age text, the share whose marital status contains D."""
    rows = _named(spark, data_dir, ["Sex", "MannerOfDeath", "MaritalStatus", "AgeRecode27"])
    base = rows.where(contains_text("Sex", "M") & contains_text("MannerOfDeath", "2"))
    out = conditional_ratio(base.withColumnRenamed("AgeRecode27", "age_bin_27"), "age_bin_27",
                            contains_text("MaritalStatus", "D"))
    return out


def cohort_probability_report(spark: SparkSession, data_dir: str, manner: str = "3") -> DataFrame:
    """Per five-field cohort: the share of member lines whose manner contains ``manner``, from named fields."""
    names = {
        "Sex": "sex", "AgeRecode27": "age_bin_27", "Race": "race", "HispanicOriginRaceRecode": "hispanic_code",
        "EducationReportingFlag": "edu_flag", "Education1989Revision": "edu_1989",
        "Education2003Revision": "edu_2003", "MannerOfDeath": "manner",
    }
    scanned = hdr.scan_sidecar_header(kaggle_lines(spark, data_dir), kaggle_headers(spark, data_dir), list(names))
    records = scanned.select(*[
        (F.col(src) if dst in ("sex", "manner") else strict_int(F.col(src))).alias(dst)
        for src, dst in names.items()
    ])
    return cohort_probability_of(records, five_field_cohorts(spark, data_dir), contains_text("manner", manner))


# ------------------------------------------------------------------ reports from year-first lines

def calendar_counts_report(spark: SparkSession, data_dir: str, manner: str = "3") -> DataFrame:
    """Lines of one exact manner counted per month and, separately, per weekday, from one scan."""
    parts = split_fields(strip_one_cr(F.col("line")))
    base = college_lines(spark, data_dir).select(parts.alias("p"))
    counted = base.where((F.size("p") >= 12) & (F.get(F.col("p"), 11) == manner))
    keys = counted.select(strict_int(F.get(F.col("p"), 4)).alias("month"), strict_int(F.get(F.col("p"), 10)).alias("weekday"))
    agg = keys.groupingSets([["month"], ["weekday"]], "month", "weekday").agg(
        F.count(F.lit(1)).alias("n"), F.grouping("month").alias("_gm")
    )
    monthly = F.col("_gm") == 0
    rows = agg.select(
        F.when(monthly, F.lit("month")).otherwise(F.lit("weekday")).alias("report"),
        F.when(monthly, F.col("month")).otherwise(F.col("weekday")).alias("key"),
        "n",
    ).where(F.col("key").isNotNull())
    return with_positions(rows, key_order("key"), within=("report",))


def yearly_cause_ranking_from_lines(lines: DataFrame, first_year: int = 2005, last_year: int = 2012) -> DataFrame:
    """Per data year: male lines per 113-bin cause with count, share and rank."""
    p = split_fields(strip_one_cr(F.col("line")))
    base = lines.select(p.alias("p")).select(
        F.size("p").alias("_n"),
        strict_int(F.get(F.col("p"), 0)).alias("data_year"),
        F.get(F.col("p"), 5).alias("sex"),
        strict_int(F.get(F.col("p"), 14)).alias("cause_bin"),
    )
    counted = base.where(
        (F.col("_n") >= 15) & F.col("data_year").between(first_year, last_year)
        & F.col("cause_bin").isNotNull() & (F.col("sex") == "M")
    )
    counts = counted.groupBy("data_year", "cause_bin").agg(F.count(F.lit(1)).alias("n"))
    shared = share_of_total(counts, "data_year")
    ranked = with_positions(shared, count_desc_then_key("n", "cause_bin"), within=("data_year",))
    return ranked.select("data_year", "cause_bin", "n", "fraction", "pos")


def yearly_cause_report_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Male cause ranking per data year from the year-first lines, written as one text report per year."""
    ranked = yearly_cause_ranking_from_lines(college_lines(spark, data_dir))
    out = output_dir or fresh_output_dir(spark, "yearly_cause_reports")
    write_scoped_reports(ranking_lines(ranked, ("data_year",)), out, "data_year")
    return ranked


def cohort_report_lines(ranked: DataFrame, cohorts: DataFrame) -> DataFrame:
    """One report: header, then per cohort in line order its text and its ranking lines."""
    spark = ranked.sparkSession
    header = spark.createDataFrame([(0, 0, REPORT_HEADER)], "k1 long, k2 int, line string")
    titles = cohorts.select(F.col("cohort_id").alias("k1"), F.lit(0).alias("k2"), "line")
    data = ranked.select(
        F.col("cohort_id").alias("k1"), F.col("pos").alias("k2"),
        report_line(F.col("cause_bin"), F.col("n"), F.col("fraction")).alias("line"),
    )
    lines = header.unionByName(titles).unionByName(data)
    return numbered(lines, [F.col("k1"), F.col("k2")]).select("line_no", "line")


def cohort_cause_ranking(records: DataFrame, cohorts: DataFrame, granularity: int = 39) -> DataFrame:
    """Per cohort: each cause bin's member count, share of the cohort and rank."""
    bin_name = f"cause_bin_{granularity}"
    totals = coh.cohort_totals(records, cohorts, keys=(bin_name,))
    counts = totals.select("cohort_id", "label", F.col(bin_name).alias("cause_bin"), F.col("n_total").alias("n"))
    shared = share_of_total(counts, "cohort_id")
    ranked = with_positions(shared, count_desc_then_key("n", "cause_bin"), within=("cohort_id",))
    return ranked.select("cohort_id", "label", "cause_bin", "n", "fraction", "pos")


def cohort_cause_report_file(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per four-field cohort: cause ranking from the year-first lines, written as one text report."""
    lines = college_lines(spark, data_dir)
    p = split_fields(strip_one_cr(F.col("line")))
    long_enough = lines.where(F.size(p) >= COLLEGE.min_fields)
    records = lay.load_layout(long_enough, COLLEGE)
    cohorts = four_field_cohorts(spark, data_dir)
    ranked = cohort_cause_ranking(records, cohorts)
    out = output_dir or fresh_output_dir(spark, "cohort_cause_report")
    write_single_report(cohort_report_lines(ranked, cohorts), out)
    return ranked


def recover_rejected_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Records of all three layouts that strict loading rejects although their line can be read without doubt.

    The lines that stay rejected are kept beside them under ``output_dir``.
    """
    lines = {"college": college_lines, "kaggle": kaggle_lines, "nber": nber_lines}
    return rec.recover_lines({name: read(spark, data_dir) for name, read in lines.items()}, output_dir)[0]
