"""Exports and text reports of the typed record table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalrecs.plans.cohort_reports import four_field_cohorts
from vitalrecs.plans.file_reports import cohort_cause_ranking, cohort_report_lines
from vitalrecs.plans.record_reports import cause_ranking_per_year
from vitalrecs.sources.export import read_export, read_export_text, write_export
from vitalrecs.sources.reports import ranking_lines, write_scoped_reports, write_single_report
from vitalrecs.sources.tables import death_records
from vitalrecs.storage import fresh_output_dir


def export_records_csv(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every record row as a headerless 18-field line and return the lines as written."""
    out = output_dir or fresh_output_dir(spark, "export_records")
    write_export(death_records(spark, data_dir), out)
    return read_export_text(spark, out)


def load_export_layout(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export the records, then read the lines back with the export layout (a round trip)."""
    out = output_dir or fresh_output_dir(spark, "export_round_trip")
    write_export(death_records(spark, data_dir), out)
    return read_export(spark, out)


def write_cause_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, first_year: int = 2005, last_year: int = 2012
) -> DataFrame:
    """Write the male 113-bin cause ranking of each data year as a text report; return its lines."""
    ranked = cause_ranking_per_year(spark, data_dir, first_year, last_year)
    lines = ranking_lines(ranked, ("data_year",))
    out = output_dir or fresh_output_dir(spark, "cause_reports")
    write_scoped_reports(lines, out, "data_year")
    return lines.select("data_year", "line_no", "line")


def write_cohort_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every four-field cohort's 39-bin cause ranking into one text report; return its lines."""
    cohorts = four_field_cohorts(spark, data_dir)
    ranked = cohort_cause_ranking(death_records(spark, data_dir), cohorts)
    lines = cohort_report_lines(ranked, cohorts)
    out = output_dir or fresh_output_dir(spark, "cohort_report")
    write_single_report(lines, out)
    return lines.select(F.col("line_no").cast("int").alias("line_no"), "line")
