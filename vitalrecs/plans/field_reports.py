"""Reports over named-field files with keys, conditions and texts of the caller's choice.

A report counts, per text of its key field, the lines that meet its base
conditions and those that also meet its match conditions. Any number of
reports run together: each line is read and split once and gives one small
row for every report it takes part in, which are added up before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalrecs.functions.text import contains_text, strip_one_cr
from vitalrecs.operators.counts import conditional_ratio
from vitalrecs.plans.file_reports import kaggle_headers, kaggle_lines
from vitalrecs.sources.headers import field_names, scan_sidecar_header


@dataclass(frozen=True)
class FieldReport:
    """One report; conditions map a field name to a text that the field must contain."""

    name: str
    key: str
    match: Mapping[str, str]
    base: Mapping[str, str] = field(default_factory=dict)

    def fields(self) -> set[str]:
        return {self.key, *self.match, *self.base}


def _all(conditions: Iterable[Column]) -> Column:
    return reduce(Column.__and__, conditions, F.lit(True))


def run_field_reports(lines: DataFrame, headers: DataFrame, reports: list[FieldReport]) -> DataFrame:
    """Per report, key field and its text: ``n_match``, ``n_total`` and their ``fraction``.

    Blank lines and lines that lack a field of the report are skipped; texts
    without a match are left out. A field that no header names is a
    ``ValueError``; a missing header or one that repeats a name fails the job.
    """
    used = sorted(set().union(*(r.fields() for r in reports)))
    unknown = set(used) - set(field_names(headers))
    if unknown:
        raise ValueError(f"no header names the fields {sorted(unknown)}")
    named = scan_sidecar_header(lines.where(strip_one_cr(F.col("line")) != ""), headers, used)

    def entry(r: FieldReport) -> Column:
        takes_part = _all([
            *(F.col(f"`{f}`").isNotNull() for f in sorted(r.fields())),
            *(contains_text(F.col(f"`{f}`"), text) for f, text in r.base.items()),
        ])
        return F.when(takes_part, F.struct(
            F.lit(r.name).alias("report"), F.lit(r.key).alias("field"), F.col(f"`{r.key}`").alias("value"),
            _all(contains_text(F.col(f"`{f}`"), text) for f, text in r.match.items()).alias("_hit"),
        ))

    entries = named.select(F.explode(F.array_compact(F.array(*map(entry, reports)))).alias("_e")).select("_e.*")
    return conditional_ratio(entries, ["report", "field", "value"], F.col("_hit"))


def named_field_report_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of deaths whose manner contains 2 by every field, and divorced men of race 1 by age."""
    headers = kaggle_headers(spark, data_dir)
    by_field = [FieldReport("by_field", f, {"MannerOfDeath": "2"}) for f in field_names(headers) if f != "Id"]
    divorced = FieldReport(
        "two_attributes", "AgeRecode27", {"MaritalStatus": "D", "Race": "1", "MannerOfDeath": "2"}, {"Sex": "M"}
    )
    return run_field_reports(kaggle_lines(spark, data_dir), headers, [*by_field, divorced])
