"""Row filters over typed records.

Every filter is a single ``where`` so Catalyst can push the simple parts
(equalities, ranges, NULL checks) into the Parquet scan. Text tests are
literal and case-sensitive; NULL matches nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalrecs.functions.text import contains_text, equals_text
from vitalrecs.operators.cohorts import (
    STANDARD_BANDS,
    BandSet,
    age_band_test,
    cohort_test,
    education_test,
    race_group_test,
)
from vitalrecs.schema import CAUSE_GRANULARITIES


def all_of(tests: list[Column]) -> Column:
    out = F.lit(True)
    for t in tests:
        out = out & t
    return out


def filter_contains(records: DataFrame, keys: dict[str, str]) -> DataFrame:
    """Keep rows where every named column contains its key as a substring."""
    return records.where(all_of([contains_text(c, k) for c, k in keys.items()]))


def filter_equals(records: DataFrame, keys: dict[str, str]) -> DataFrame:
    """Keep rows where every named column equals its key exactly."""
    return records.where(all_of([equals_text(c, k) for c, k in keys.items()]))


def filter_year(records: DataFrame, year: int | None) -> DataFrame:
    """Keep one data year; ``None`` or ``-1`` keeps every year."""
    if year is None or year == -1:
        return records
    return records.where(F.col("data_year") == year)


def filter_age_band(records: DataFrame, band: str, bands: BandSet = STANDARD_BANDS) -> DataFrame:
    """Keep rows whose 27-bin age code lies in the named band."""
    return records.where(age_band_test(bands, band))


def filter_race_group(records: DataFrame, group: str, bands: BandSet = STANDARD_BANDS) -> DataFrame:
    """Keep rows of the named race group: a race code with a range of Hispanic-origin codes."""
    return records.where(race_group_test(bands, group))


def filter_education(records: DataFrame, level: str, bands: BandSet = STANDARD_BANDS) -> DataFrame:
    """Keep rows of an education level; the reporting flag picks the coding revision."""
    return records.where(education_test(bands, level))


def filter_cohort(
    records: DataFrame,
    race_group: str,
    education: str,
    sex: str,
    age_band: str | None = None,
    bands: BandSet = STANDARD_BANDS,
) -> DataFrame:
    """Keep the members of one cohort; with ``age_band`` it is a five-field cohort."""
    return records.where(cohort_test(bands, race_group, education, sex, age_band))


def check_granularity(granularity: int) -> None:
    """Refuse a cause granularity other than 39, 113 or 352 before any job runs."""
    if granularity not in CAUSE_GRANULARITIES:
        raise ValueError(f"cause granularity must be one of {CAUSE_GRANULARITIES}, not {granularity}")


def cause_bin_column(granularity: int) -> Column:
    check_granularity(granularity)
    return F.col(f"cause_bin_{granularity}")


def select_cause_bin(records: DataFrame, granularity: int, keep: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """Project each row's cause at the chosen granularity as ``cause_bin``."""
    return records.select(*keep, cause_bin_column(granularity).alias("cause_bin"))
