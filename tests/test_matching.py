"""Matched controls against the best matching found by dynamic programming over single deaths."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from vitalrecs.operators.matching import nearest_controls, units_taken
from vitalrecs.plans.linked_reports import matched_controls
from vitalrecs.sources.tables import death_records


def _smallest_sum(one: list[int], other: list[int]) -> int:
    """The smallest sum of gaps when each of the fewer ages gets its own partner."""
    few, many = sorted((sorted(one), sorted(other)), key=len)
    best = [0] * (len(many) + 1)
    for i, age in enumerate(few):
        row = [float("inf")] * (len(many) + 1)
        for j in range(i + 1, len(many) + 1):
            row[j] = min(row[j - 1], best[j - 1] + abs(age - many[j - 1]))
        best = row
    return best[-1]


def _check(people: list[tuple], pairs: list[tuple], per_case: int) -> None:
    """``people`` holds (id, is_case, group, age), ``pairs`` (case, control, gap)."""
    known = {p[0]: p[1:] for p in people}
    used = [control for _, control, _ in pairs if control is not None]
    assert len(used) == len(set(used))
    assert {case for case, _, _ in pairs} == {p[0] for p in people if p[1]}
    sums, links = Counter(), Counter()
    for case, control, gap in pairs:
        if control is None:
            assert gap is None and sum(p[0] == case for p in pairs) == 1
            continue
        assert known[case][0] and not known[control][0] and known[case][1] == known[control][1]
        assert gap == abs(known[case][2] - known[control][2])
        sums[known[case][1]] += gap
        links[case] += 1
    assert max(links.values(), default=0) <= per_case
    ages = defaultdict(lambda: ([], []))
    for _, is_case, group, age in people:
        ages[group][not is_case].extend([age] * (per_case if is_case else 1))
    for group, (places, controls) in ages.items():
        assert sum(known[c][1] == group for c in used) == min(len(places), len(controls))
        assert sums[group] == _smallest_sum(places, controls)


def test_units_taken_is_shortest():
    rng = random.Random(4)
    for _ in range(400):
        points = sorted(rng.sample(range(-5, 60), rng.randint(1, 7)))
        offered = [rng.randint(0, 6) for _ in points]
        wanted = [0] * len(points)
        for _ in range(rng.randint(0, sum(offered))):
            wanted[rng.randrange(len(points))] += 1
        taken = units_taken(points, wanted, offered)
        assert sum(taken) == sum(wanted) and all(0 <= t <= o for t, o in zip(taken, offered, strict=True))

        def ages(units: list[int]) -> list[int]:
            return [p for p, n in zip(points, units, strict=True) for _ in range(n)]

        assert sum(abs(a - b) for a, b in zip(ages(taken), ages(wanted), strict=True)) == _smallest_sum(ages(wanted), ages(offered))


def test_groups_with_many_few_and_no_controls(spark):
    rng = random.Random(7)
    people = [
        (i, rng.random() < share, group, rng.choice((0, 3, 30, 31, 32, 60, 61, 99)))
        for i, (group, share) in enumerate([("many", 0.1)] * 150 + [("few", 0.5)] * 60 + [("cases", 1.1)] * 5 + [("controls", 0)] * 5)
    ]
    frame = spark.createDataFrame(people, "record_id long, is_case boolean, grp string, age int")
    _check(people, [tuple(r) for r in nearest_controls(frame, ("grp",), "age", 3).collect()], 3)
    assert nearest_controls(frame.limit(0), ("grp",), "age").count() == 0


@pytest.mark.parametrize("table", ["sf0.001"])
def test_each_suicide_gets_its_controls(spark, data_root, table):
    deaths = death_records(spark, f"{data_root}/{table}").dropDuplicates(["record_id"]).collect()
    people = [
        (d["record_id"], "2" in d["manner"], (d["data_year"], d["sex"], d["race"]), d["age"])
        for d in deaths if None not in (d["manner"], d["sex"], d["race"], d["age"]) and d["age"] != 999
    ]
    _check(people, [tuple(r) for r in matched_controls(spark, f"{data_root}/{table}").collect()], 4)
