"""Every named report by name, for tools that run reports generically."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vitalrecs.plans import cohort_reports as cr
from vitalrecs.plans import comparison_reports as cmp
from vitalrecs.plans import exports as ex
from vitalrecs.plans import field_reports as nf
from vitalrecs.plans import file_reports as fr
from vitalrecs.plans import linked_reports as lr
from vitalrecs.plans import record_reports as rr
from vitalrecs.plans import revision_reports as rev

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Report] = {
    # record reports
    "count_by_key": rr.count_by_key,
    "count_where": rr.count_where,
    "join_counts": rr.join_counts,
    "manner_rate_by_category": rr.manner_rate_by_category,
    "manner_rate_by_category_per_year": rr.manner_rate_by_category_per_year,
    "suicide_rate_by_sex": rr.suicide_rate_by_sex,
    "attribute_share_by_bin": rr.attribute_share_by_bin,
    "two_attribute_count_by_bin": rr.two_attribute_count_by_bin,
    "share_of_total": rr.share_of_total,
    "manner_rate_all_categories": rr.manner_rate_all_categories,
    "cause_ranking": rr.cause_ranking,
    "cause_ranking_all_granularities": rr.cause_ranking_all_granularities,
    "cause_ranking_per_year": rr.cause_ranking_per_year,
    "count_by_month": rr.count_by_month,
    "count_by_weekday": rr.count_by_weekday,
    "calendar_counts_by_manner": rr.calendar_counts_by_manner,
    "sort_by_count": rr.sort_by_count,
    "sort_by_key": rr.sort_by_key,
    "dedupe_records": rr.dedupe_records,
    "record_copy_histogram": rr.record_copy_histogram,
    "late_record_audit": rr.late_record_audit,
    "filter_contains": rr.filter_contains,
    "filter_equals": rr.filter_equals,
    "filter_year": rr.filter_year,
    "filter_age_band": rr.filter_age_band,
    "filter_race_group": rr.filter_race_group,
    "filter_education": rr.filter_education,
    "filter_cohort_with_age": rr.filter_cohort_with_age,
    "filter_cohort": rr.filter_cohort,
    "select_cause_bin": rr.select_cause_bin,
    # cohort reports
    "parse_cohort_file": cr.parse_cohort_file,
    "tag_cohorts": cr.tag_cohorts,
    "tag_cohorts_no_age": cr.tag_cohorts_no_age,
    "cohort_probability": cr.cohort_probability,
    "cohort_probability_by_year": cr.cohort_probability_by_year,
    "cohort_probability_all_years": cr.cohort_probability_all_years,
    "cohort_manner_matrix": cr.cohort_manner_matrix,
    "cohort_manner_matrix_per_year": cr.cohort_manner_matrix_per_year,
    "cause_ranking_by_cohort": cr.cause_ranking_by_cohort,
    "cause_ranking_by_cohort_per_year": cr.cause_ranking_by_cohort_per_year,
    "cohort_overlap_matrix": cr.cohort_overlap_matrix,
    "cohort_match_multiplicity": cr.cohort_match_multiplicity,
    # groups compared
    "manner_risk_model": cmp.manner_risk_model,
    "high_share_cohort_search": cmp.high_share_cohort_search,
    "excess_deaths_by_cause": cmp.excess_deaths_by_cause,
    "age_adjusted_cohort_probability": cmp.age_adjusted_cohort_probability,
    "cohort_cause_similarity": cmp.cohort_cause_similarity,
    # revisions, certainty and publication
    "report_as_of": rev.report_as_of,
    "publishable_counts": rev.publishable_counts,
    "cause_change_points": rev.cause_change_points,
    "cohort_share_intervals": rev.cohort_share_intervals,
    "raked_death_weights": rev.raked_death_weights,
    "latent_death_profiles": rev.latent_death_profiles,
    # deaths and codes related
    "matched_controls": lr.matched_controls,
    "code_dependencies": lr.code_dependencies,
    # raw line files
    "load_college_layout": fr.load_college_layout,
    "load_kaggle_layout": fr.load_kaggle_layout,
    "load_nber_layout": fr.load_nber_layout,
    "load_all_layouts": fr.load_all_layouts,
    "quarantine_malformed_lines": fr.quarantine_malformed_lines,
    "records_load_audit": fr.records_load_audit,
    "ingest_college_files": fr.ingest_college_files,
    "ingest_kaggle_files": fr.ingest_kaggle_files,
    "ingest_nber_files": fr.ingest_nber_files,
    "incremental_file_ingest": fr.incremental_file_ingest,
    "convert_nber_to_export_csv": fr.convert_nber_to_export_csv,
    "recover_rejected_lines": fr.recover_rejected_lines,
    "parse_header_file": fr.parse_header_file,
    "scan_sidecar_header": fr.scan_sidecar_header,
    "suicide_by_sex_education_report": fr.suicide_by_sex_education_report,
    "divorced_male_suicide_age_report": fr.divorced_male_suicide_age_report,
    "cohort_probability_report": fr.cohort_probability_report,
    "named_field_report_batch": nf.named_field_report_batch,
    "calendar_counts_report": fr.calendar_counts_report,
    "yearly_cause_report_files": fr.yearly_cause_report_files,
    "cohort_cause_report_file": fr.cohort_cause_report_file,
    # exports and text reports
    "export_records_csv": ex.export_records_csv,
    "load_export_layout": ex.load_export_layout,
    "write_cause_report": ex.write_cause_report,
    "write_cohort_report": ex.write_cohort_report,
}
