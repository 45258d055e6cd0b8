"""Reports on revisions, certainty and publication, against plain recounts and searches of every case."""

from __future__ import annotations

import datetime
import itertools
import math
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest

from vitalrecs.functions.text import contains_text
from vitalrecs.operators.disclosure import hidden_counts
from vitalrecs.plans import cohort_reports as cr
from vitalrecs.plans import comparison_reports as cmp
from vitalrecs.plans import revision_reports as rev
from vitalrecs.schema import KAGGLE, LAYOUTS
from vitalrecs.sources import recovery
from vitalrecs.sources.tables import death_records
from vitalrecs.streaming import jobs


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_shares_as_of_a_date_equal_a_recount(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    found = rev.report_as_of(spark, folder).toPandas()
    records = death_records(spark, folder).dropDuplicates(["record_id"])
    days = sorted({r[0].date() for r in records.select("loaded_at").collect()})
    assert sorted(set(found["as_of"])) == days
    cohorts = cr.five_field_cohorts(spark, folder)
    assert len(found) == cohorts.count() * len(days)
    for day in (days[0], days[len(days) // 2], days[-1]):
        known = records.where(records.loaded_at < datetime.datetime.combine(day, datetime.time()) + datetime.timedelta(1))
        recount = cr.cohort_probability_of(known, cohorts, contains_text("manner", "3")).collect()
        then = found[found["as_of"] == day].set_index("cohort_id")
        for row in recount:
            assert (then.n_match[row["cohort_id"]], then.n_total[row["cohort_id"]]) == (row["n_match"], row["n_total"])


def _secret(full: np.ndarray, hidden: set) -> set:
    """The cells whose count differs in some table with the same published counts.

    If a count can change at all, some table changes every count by one at most.
    """
    rows, columns = full.shape
    free = [c for c in np.ndindex(rows - 1, columns - 1) if c in hidden]
    changed = set()
    for steps in itertools.product((-1, 0, 1), repeat=len(free)):
        other = np.zeros_like(full)
        for cell, step in zip(free, steps, strict=True):
            other[cell] = step
        other[-1] = other.sum(axis=0)
        other[:, -1] = other.sum(axis=1)
        if (full + other >= 0).all() and all(c in hidden for c in zip(*np.nonzero(other), strict=True)):
            changed |= set(zip(*np.nonzero(other), strict=True))
    return changed


def test_small_counts_stay_secret_and_nothing_is_hidden_needlessly():
    rng = np.random.default_rng(5)
    for _ in range(60):
        shape = rng.choice([(1, 1), (1, 3), (2, 2), (2, 4), (3, 3)])
        full = np.pad(rng.choice([0, 0, 1, 2, 5, 12, 30, 44], shape), ((0, 1), (0, 1)))
        full[-1] = full.sum(axis=0)
        full[:, -1] = full.sum(axis=1)
        cells = {c: int(n) for c, n in np.ndenumerate(full)}
        small = {c for c, n in cells.items() if 0 < n < 10}
        hidden = hidden_counts(cells, {c for c in cells if c[0] == shape[0] or c[1] == shape[1]}, 10)
        assert small <= hidden and small <= _secret(full, hidden)
        for cell in hidden - small:
            assert not small <= _secret(full, hidden - {cell})


def test_publishable_tables_show_true_counts_and_totals(spark, data_root):
    found = rev.publishable_counts(spark, f"{data_root}/sf0.01").collect()
    deaths = death_records(spark, f"{data_root}/sf0.01").where("race is not null and cause_bin_39 is not null").dropDuplicates(["record_id"])
    counts = Counter()
    for r in deaths.select("data_year", "race", "cause_bin_39").collect():
        counts.update((r[0], race, cause) for race in (r[1], None) for cause in (r[2], None))
    races, causes = ({(k[0], k[i]) for k in counts} for i in (1, 2))
    assert {tuple(r)[:3] for r in found} == {(y, race, cause) for y, race in races for z, cause in causes if y == z}
    assert all(r["n"] == counts[tuple(r)[:3]] and not 0 < r["n"] < 10 for r in found if r["n"] is not None)


def test_level_stretches_are_the_best_of_all():
    rng = np.random.default_rng(6)
    for months in (1, 2, 5, 9):
        for _ in range(20):
            series = rng.poisson(np.repeat(rng.choice([0, 2, 20], 3), 3)[:months])
            choices = []
            for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, months), k) for k in range(months)):
                edges = [0, *cuts, months]
                sums = [(int(series[a:b].sum()), b - a) for a, b in itertools.pairwise(edges)]
                score = sum(d * math.log(d / n) for d, n in sums if d) - len(cuts) * math.log(months)
                choices.append((-round(score, 7), len(cuts), cuts))
            best = min(choices)[2]
            assert tuple(at for at, _ in rev.level_stretches(series))[1:] == best


def test_change_points_cover_every_month(spark, data_root):
    rows = rev.cause_change_points(spark, f"{data_root}/sf0.01").collect()
    months = Counter()
    for r in rows:
        months[r["cause_bin"]] += r["n_months"]
        assert r["level"] == r["n"] / r["n_months"]
    assert set(months.values()) == {120}


def test_share_intervals(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = {r["cohort_id"]: r for r in rev.cohort_share_intervals(spark, folder, redraws=800).collect()}
    assert found == {r["cohort_id"]: r for r in rev.cohort_share_intervals(spark, folder, redraws=800).collect()}
    for row in cmp.age_adjusted_cohort_probability(spark, folder).collect():
        own = found[row["cohort_id"]]
        if row["adjusted"] is None:
            assert own["adjusted"] is None and own["lower"] is None
            continue
        assert own["adjusted"] == pytest.approx(row["adjusted"])
        assert own["lower"] <= own["adjusted"] <= own["upper"]
        if row["n_total"] > 3000:  # close to a plain share's standard error
            error = math.sqrt(row["fraction"] * (1 - row["fraction"]) / row["n_total"])
            assert (own["upper"] - own["lower"]) / (4 * error) == pytest.approx(1, abs=0.35)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_weights_meet_every_margin(spark, data_root, scale):
    deaths = death_records(spark, f"{data_root}/{scale}").dropDuplicates(["record_id"]).toPandas()
    weights = rev.raked_death_weights(spark, f"{data_root}/{scale}").toPandas().set_index("record_id")["weight"]
    names = list(cmp.DEMOGRAPHICS)
    complete = deaths.dropna(subset=names).set_index("record_id")
    assert sorted(weights.index) == sorted(complete.index) and (weights > 0).all()
    assert weights.sum() == pytest.approx(len(deaths), rel=1e-3)
    for name in names:
        target = deaths.loc[deaths[name].isin(complete[name].unique()), name].value_counts(normalize=True)
        share = weights.groupby(complete[name]).sum() / weights.sum()
        assert (share / target).sub(1).abs().max() < 1e-3


def test_recovers_lines_that_can_be_read_without_doubt(spark):
    good = "2005,0,6,1,1,M,22,30,10,S,1,3,X95,300,100,30,1,6"
    lines = [  # made up for the test
        good, good.replace(",S,", ',"S, single",'), good.replace("2005,", " 2005.0 ,") + "\r", good.replace(",22,", ",,"),
        good.replace(",M,", ',"M",').replace(",1,6", ",1,"), good.replace(",22,", ",NA,"), good.replace("2005", ""), "2005,0", "",
        good.replace(",S,", ',"S,'), good.replace(",22,", ",99999999999,"), good.replace(",22,", ",7.5,"),
    ]
    table = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    recovered, rejected = recovery.recover_lines({"college": table})
    found = {r["line_no"]: r for r in recovered.collect()}
    assert set(found) == {1, 2, 3, 4}
    assert found[1]["marital_status"] == "S, single" and found[2]["data_year"] == 2005 and found[3]["age"] is None
    assert found[4]["sex"] == "M" and found[4]["hispanic_code"] is None and found[4]["race"] == 1
    assert {r["line_no"]: (r["reason"], r["line"]) for r in rejected.collect()} == {
        i: (reason, lines[i]) for i, reason in
        {5: "bad_int", 6: "no_year", 7: "short", 8: "blank", 10: "bad_int", 11: "bad_int"}.items()
    }


def test_alerts_equal_a_replay_and_survive_a_stop(spark, data_root):
    records = death_records(spark, f"{data_root}/sf0.001")
    source, out = (tempfile.mkdtemp(prefix="alerts-") for _ in range(2))
    for part in (records.where("year(loaded_at) < 2010"), records.where("year(loaded_at) >= 2010")):
        part.coalesce(1).write.mode("append").parquet(f"{source}/in")
    with pytest.raises(Exception, match="stopped after batch"):
        jobs.stream_cause_alerts(spark, f"{source}/in", f"{out}/run", stop_after_batches=1)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.stream_cause_alerts(spark, f"{source}/in", f"{out}/run").collect()}
    arrived, first = defaultdict(list), records.agg({"data_year": "min"}).first()[0]
    for r in records.dropDuplicates(["record_id"]).collect():
        if r.cause_bin_39 is not None and r.month_of_death in range(1, 13) and r.loaded_at.year <= r.data_year + 1:
            arrived[r.data_year, r.month_of_death, r.cause_bin_39].append(r.loaded_at)
    expected = {}
    for (year, month, cause), times in arrived.items():
        before = [len(arrived.get((y, month, cause), ())) for y in range(max(first, year - 5), year)]
        if before:
            mean = sum(before) / len(before)
            passed = [t for n, t in enumerate(sorted(times), 1) if n > mean + 3 * math.sqrt(mean)]
            if passed:
                expected[year, month, cause] = (len(times), mean, passed[0])
    assert found == expected and expected
    # The record table's many small files are counted together, not a few at a time.
    assert spark.read.parquet(f"{out}/run/alerts/counts").select("_batch").distinct().count() == 1


def test_field_positions_of_the_long_layouts():
    assert (KAGGLE.position("manner"), KAGGLE.position("cause_bin_39"), KAGGLE.min_fields) == (19, 28, 38)
    assert (LAYOUTS["nber"].position("race"), LAYOUTS["nber"].position("data_year")) == (109, 15)
