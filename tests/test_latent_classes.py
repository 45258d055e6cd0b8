"""The latent class fit: planted groups are found, and further steps add almost nothing."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from vitalrecs.operators.latent_classes import latent_classes
from vitalrecs.plans.revision_reports import PROFILE_CODES, latent_death_profiles
from vitalrecs.sources.tables import death_records


def _steps(rows: Counter, model: list, attributes: int, times: int) -> list[float]:
    """The mean log-likelihood before each of some plain steps of expectation maximisation."""
    shares, chances = {}, defaultdict(float)
    for profile, share, attribute, value, chance in model:
        shares[profile] = share
        chances[profile, attribute, value] = chance
    total, fits = sum(rows.values()), []
    for _ in range(times):
        fit, sums, members = 0.0, defaultdict(float), defaultdict(float)
        for row, n in rows.items():
            joint = {k: s * math.prod(chances[k, a, v] for a, v in row) for k, s in shares.items()}
            all_ = sum(joint.values())
            fit += n * math.log(all_)
            for k, p in joint.items():
                members[k] += n * p / all_
                for a, v in row:
                    sums[k, a, v] += n * p / all_
        fits.append(fit / total)
        shares = {k: m / total for k, m in members.items()}
        chances = defaultdict(float, {key: s / members[key[0]] for key, s in sums.items() if members[key[0]]})
    return fits


def test_finds_planted_groups(spark):
    rng = np.random.default_rng(2)
    rows = []
    for group, n in ((0, 3000), (1, 1000)):
        codes = np.where(rng.random((n, 4)) < 0.9, group, 1 - group)
        rows += [(int(a), int(b), "xy"[c], None if d else "z") for a, b, c, d in codes]
    found = latent_classes(spark.createDataFrame(rows, "a int, b int, c string, d string"), ("a", "b", "c", "d"), 2).collect()
    shares = {r["profile"]: r["share"] for r in found}
    assert shares[1] == pytest.approx(0.75, abs=0.05)
    chance = {(r["profile"], r["attribute"], r["value"]): r["probability"] for r in found}
    for key in ((1, "a", "0"), (2, "b", "1"), (1, "c", "x"), (2, "d", None)):
        assert chance[key] == pytest.approx(0.9, abs=0.06)


def test_profiles_of_deaths_are_a_maximum(spark, data_root):
    folder = f"{data_root}/sf0.001"
    model = [tuple(r) for r in latent_death_profiles(spark, folder).collect()]
    deaths = death_records(spark, folder).dropDuplicates(["record_id"]).select(*PROFILE_CODES).collect()
    rows = Counter(tuple((a, None if v is None else str(v)) for a, v in zip(PROFILE_CODES, r, strict=True)) for r in deaths)
    fits = _steps(rows, model, len(PROFILE_CODES), 60)
    assert 0 <= fits[-1] - fits[0] < 0.01
    single = sum(n * math.log(n / len(deaths)) for a in PROFILE_CODES for n in Counter(r[a] for r in deaths).values())
    assert fits[0] > single / len(deaths)
    sums = defaultdict(float)
    for profile, _, attribute, _, chance in model:
        sums[profile, attribute] += chance
    assert all(s == pytest.approx(1) for s in sums.values()) and len(sums) == 6 * len(PROFILE_CODES)
