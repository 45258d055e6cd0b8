"""Hand-worked results on the twelve-record fixture."""

from __future__ import annotations

import pytest

from tests.fixtures import GOLDEN_FIVE, GOLDEN_FOUR, GOLDEN_LINES, write_data_dir
from vitalrecs.functions.text import equals_text
from vitalrecs.plans import cohort_reports as cr
from vitalrecs.plans import record_reports as rr
from vitalrecs.sources.tables import death_records


@pytest.fixture(scope="module")
def golden(spark):
    return write_data_dir(spark, GOLDEN_LINES, GOLDEN_FIVE, GOLDEN_FOUR)


def ratios(df, key, *prefix):
    out = {}
    for r in df.collect():
        k = ":".join(str(r[p]) for p in prefix) + (":" if prefix else "") + str(r[key])
        out[k] = (r["n_match"], r["n_total"])
    return out


def test_manner_rate_by_category(spark, golden):
    got = ratios(rr.manner_rate_by_category(spark, golden), "marital_status")
    assert got == {"D": (3, 3), "M": (1, 3), "S": (1, 3)}


def test_rate_by_sex_blocks(spark, golden):
    got = ratios(rr.suicide_rate_by_sex(spark, golden, key="marital_status"), "marital_status", "sex")
    assert got == {"F:D": (1, 1), "M:D": (2, 2), "M:M": (1, 2), "M:S": (1, 2)}


def test_attribute_share_by_bin(spark, golden):
    got = ratios(rr.attribute_share_by_bin(spark, golden), "age_bin_27")
    assert got == {"13": (1, 1), "14": (1, 2)}


def test_two_attribute_count_by_bin(spark, golden):
    got = {r["age_bin_27"]: r["n"] for r in rr.two_attribute_count_by_bin(spark, golden).collect()}
    assert got == {13: 1, 14: 1}


def test_cohort_probability_with_empty_cohort(spark, golden):
    rows = {r["label"]: r for r in cr.cohort_probability(spark, golden).collect()}
    assert {k: (r["n_match"], r["n_total"]) for k, r in rows.items()} == {
        "a": (2, 3), "b": (1, 2), "c": (0, 1), "d": (0, 2), "e": (0, 0),
    }
    assert rows["e"]["fraction"] is None


def test_four_field_probability_exact_manner(spark, golden):
    records = death_records(spark, golden)
    cohorts = cr.four_field_cohorts(spark, golden)
    all_years = cr.cohort_probability_of(records, cohorts, equals_text("manner", "3"))
    assert ratios(all_years, "label") == {"a": (1, 5), "b": (1, 2), "c": (0, 0)}
    year_2005 = cr.cohort_probability_by_year(spark, golden, year=2005, manner="3")
    assert ratios(year_2005, "label") == {"a": (1, 2), "b": (1, 1), "c": (0, 0)}
    every_year = cr.cohort_probability_by_year(spark, golden, year=-1, manner="3")
    assert ratios(every_year, "label") == {"a": (1, 5), "b": (1, 2), "c": (0, 0)}


def test_cause_ranking_by_cohort(spark, golden):
    rows = cr.cause_ranking_by_cohort(spark, golden).collect()
    got = {f"{r['label']}:{r['cause_bin']}": (r["n"], r["pos"]) for r in rows}
    assert got == {"a:29": (3, 1), "a:30": (2, 2), "b:25": (1, 1), "b:30": (1, 2)}


def test_cause_ranking_men(spark, golden):
    rows = rr.cause_ranking(spark, golden, granularity=39).orderBy("pos").collect()
    assert [(r["cause_bin"], r["n"], r["pos"]) for r in rows] == [(29, 3, 1), (30, 3, 2), (20, 1, 3), (24, 1, 4)]
    assert sum(r["fraction"] for r in rows) == pytest.approx(1.0)
    rows = rr.cause_ranking(spark, golden, granularity=39, year=2005).orderBy("pos").collect()
    assert [(r["cause_bin"], r["n"]) for r in rows] == [(30, 2), (24, 1), (29, 1)]


def test_calendar_counts(spark, golden):
    months = {r["month_of_death"]: r["n"] for r in rr.count_by_month(spark, golden).collect()}
    assert months == {1: 1, 3: 1, 12: 1}
    days = {r["day_of_week"]: r["n"] for r in rr.count_by_weekday(spark, golden).collect()}
    assert days == {1: 2, 7: 1}


def test_cause_ranking_per_year(spark, golden):
    rows = rr.cause_ranking_per_year(spark, golden, granularity=39).collect()
    got = {f"{r['data_year']}:{r['cause_bin']}": (r["n"], r["pos"]) for r in rows}
    assert got == {
        "2005:30": (2, 1), "2005:24": (1, 2), "2005:29": (1, 3),
        "2006:29": (2, 1), "2006:20": (1, 2), "2006:30": (1, 3),
    }


def test_granularity_is_checked_before_any_job(spark, golden):
    with pytest.raises(ValueError):
        rr.select_cause_bin(spark, golden, granularity=50)
    with pytest.raises(ValueError):
        rr.cause_ranking(spark, golden, granularity=50)


def test_overlap_and_multiplicity(spark, golden):
    pairs = {(r["cohort_a"], r["cohort_b"]): r["n_both"] for r in cr.cohort_overlap_matrix(spark, golden).collect()}
    # Row 4 is white, both education levels, middle and old: cohorts c (3) and d (4).
    assert pairs == {(3, 4): 1}
    mult = {r["n_cohorts"]: r["n"] for r in cr.cohort_match_multiplicity(spark, golden).collect()}
    assert sum(mult.values()) == len(GOLDEN_LINES)
    tagged = cr.tag_cohorts(spark, golden).groupBy("cohort_id").count().collect()
    assert {r["cohort_id"]: r["count"] for r in tagged} == {1: 3, 2: 2, 3: 1, 4: 2}
    assert mult == {0: 5, 1: 6, 2: 1}


@pytest.fixture(scope="module")
def empty(spark):
    return write_data_dir(spark, [], GOLDEN_FIVE, GOLDEN_FOUR)


def test_empty_tables(spark, empty):
    assert [r["n"] for r in rr.count_where(spark, empty).collect()] == [0]
    probs = cr.cohort_probability(spark, empty).collect()
    assert len(probs) == len(GOLDEN_FIVE)
    assert all(r["n_total"] == 0 and r["fraction"] is None for r in probs)
    assert cr.cohort_probability_all_years(spark, empty).count() == 0
    assert rr.cause_ranking(spark, empty).count() == 0
    assert rr.sort_by_count(spark, empty).count() == 0
    assert cr.cause_ranking_by_cohort_per_year(spark, empty).count() == 0
    assert rr.manner_rate_all_categories(spark, empty).count() == 0
    assert cr.cohort_match_multiplicity(spark, empty).count() == 0
