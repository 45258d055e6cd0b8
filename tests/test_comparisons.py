"""The risk model's balance per code, and its limits where a code decides everything."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from vitalrecs.plans.comparison_reports import DEMOGRAPHICS, fit_risk, high_share_cohorts, manner_risk_model

PROFILE = "sex string, marital_status string, race int, age_bin_27 int, edu_2003 int, n_match long, n_total long"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_expected_and_observed_matches_agree_for_every_code(spark, data_root, scale):
    rows = manner_risk_model(spark, f"{data_root}/{scale}").collect()
    sums = defaultdict(lambda: [0.0, 0])
    for row in rows:
        assert 0 <= row["probability"] <= 1 and row["n_match"] <= row["n_total"]
        for name in DEMOGRAPHICS:
            sums[name, row[name]][0] += row["n_total"] * row["probability"]
            sums[name, row[name]][1] += row["n_match"]
    assert sum(row["n_total"] for row in rows) == (
        spark.read.parquet(f"{data_root}/{scale}/death_records.parquet").select("record_id").distinct().count()
    )
    for level, (expected, observed) in sums.items():
        assert abs(expected - observed) <= max(0.5, 0.005 * observed), level


def test_codes_without_any_match_get_their_limit(spark):
    rows = [
        ("M", "S", 1, 10, 1, 0, 5), ("M", "D", 1, 10, 1, 3, 3), ("M", None, 1, 10, 1, 1, 4), ("F", None, 1, 10, 1, 2, 4),
        ("M", "", 1, 10, 1, 2, 4), ("F", "", 1, 10, 1, 3, 4),
    ]
    got = {(r[0], r[1]): r["probability"] for r in fit_risk(spark.createDataFrame(rows, PROFILE)).collect()}
    assert got["M", "S"] == 0 and got["M", "D"] == 1
    odds = {k: math.log(p / (1 - p)) for k, p in got.items() if 0 < p < 1}
    assert odds["F", None] - odds["M", None] == pytest.approx(odds["F", ""] - odds["M", ""], abs=1e-6)
    assert 4 * (got["M", None] + got["F", None]) == pytest.approx(3, abs=1e-6)


def test_empty_tables_give_empty_reports(spark):
    empty = spark.createDataFrame([], PROFILE)
    assert fit_risk(empty).collect() == [] and high_share_cohorts(empty).collect() == []


def test_one_profile_gets_its_plain_share(spark):
    one = spark.createDataFrame([("M", "S", 1, 10, 1, 1, 4)], PROFILE)
    assert [r["probability"] for r in fit_risk(one).collect()] == [0.25]
