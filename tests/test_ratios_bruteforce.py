"""Ratios, shares and rankings against pandas on random records."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from vitalrecs.functions.text import contains_text
from vitalrecs.operators.counts import conditional_ratio, count_by_key, share_of_total
from vitalrecs.operators.ordering import count_desc_then_key, with_positions


@pytest.fixture(scope="module")
def frame(spark):
    rng = random.Random(8)
    # Made-up records: a dominant manner, NULLs and text variants.
    rows = [
        (
            rng.choice(["S", "M", "W", "D", " D", "d", None]),
            rng.choice(["7"] * 6 + ["2", "12", " 2", "3", "", None]),
            rng.choice([2005, 2006, 2007]),
            rng.choice(list(range(1, 12)) + [None]),
        )
        for _ in range(3000)
    ]
    pdf = pd.DataFrame(rows, columns=["marital_status", "manner", "data_year", "cause_bin"])
    sdf = spark.createDataFrame(rows, "marital_status string, manner string, data_year int, cause_bin int")
    return pdf, sdf.repartition(7)


def _key(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def test_conditional_ratio(frame):
    pdf, sdf = frame
    got = {r["marital_status"]: (r["n_match"], r["n_total"])
           for r in conditional_ratio(sdf, "marital_status", contains_text("manner", "2")).collect()}
    want = {}
    for value, group in pdf.groupby("marital_status", dropna=False):
        hits = int(group["manner"].map(lambda m: isinstance(m, str) and "2" in m).sum())
        if hits:
            want[_key(value)] = (hits, len(group))
    assert got == want


def test_share_and_positions(frame):
    pdf, sdf = frame
    counts = count_by_key(sdf, ["data_year", "cause_bin"])
    ranked = with_positions(share_of_total(counts, "data_year"), count_desc_then_key("n", "cause_bin"),
                            within=("data_year",)).collect()
    for year in (2005, 2006, 2007):
        part = pdf[pdf["data_year"] == year]
        sizes = part.groupby("cause_bin", dropna=False).size()
        expect = sorted(((int(n), _key(b)) for b, n in sizes.items()),
                        key=lambda t: (-t[0], t[1] is None, t[1] if t[1] is not None else 0))
        got = sorted((r for r in ranked if r["data_year"] == year), key=lambda r: r["pos"])
        assert [(r["n"], None if r["cause_bin"] is None else int(r["cause_bin"])) for r in got] == \
            [(n, None if b is None else int(b)) for n, b in expect]
        assert sum(r["fraction"] for r in got) == pytest.approx(1.0)
        assert [r["pos"] for r in got] == list(range(1, len(got) + 1))
