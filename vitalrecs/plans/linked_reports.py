"""Reports that relate deaths, or the codes within them, to each other.

Rows that share a ``record_id`` are copies of one death and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalrecs.functions.text import contains_text
from vitalrecs.operators.dependencies import dependencies
from vitalrecs.operators.matching import nearest_controls
from vitalrecs.schema import DEATH_RECORD_COLUMNS
from vitalrecs.sources.tables import death_records

CODES = tuple(c for c in DEATH_RECORD_COLUMNS if c not in ("record_id", "source_file", "loaded_at"))
YEARS_NOT_STATED = 999


def matched_controls(spark: SparkSession, data_dir: str, manner: str = "2", per_case: int = 4) -> DataFrame:
    """For each death whose manner contains ``manner``, the deaths of other manners nearest in age.

    Pairs agree in data year, sex and race, and no death is a control twice.
    Deaths without manner, sex, race or age take no part.
    """
    group = ("data_year", "sex", "race")
    deaths = death_records(spark, data_dir).where(F.col("age") != YEARS_NOT_STATED).dropna(subset=["manner", *group, "age"])
    people = deaths.select("record_id", contains_text("manner", manner).alias("is_case"), *group, "age").distinct()
    return nearest_controls(people, group, "age", per_case).withColumnRenamed("gap", "age_gap")


def code_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The codes, alone or up to three together, that determine another code with at most 1% exceptions."""
    return dependencies(death_records(spark, data_dir).select("record_id", *CODES).distinct(), CODES)
