"""Each report equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from vitalrecs.plans.catalog import REPORTS
from vitalrecs.plans.reference_sql import REFERENCE_SQL

CHECKED = sorted(n for n in REFERENCE_SQL if n in REPORTS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_report_matches_reference(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    df = REPORTS[name](spark, data_dir)
    got = df.collect()
    con = duck(data_dir)
    rel = con.sql(REFERENCE_SQL[name])
    assert [c.lower() for c in rel.columns] == [c.lower() for c in df.columns]
    assert_same(got, rel.fetchall(), df.columns)
