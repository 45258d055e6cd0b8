"""Operators against brute-force versions, round trips and plan checks."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.fixtures import GOLDEN_FIVE, GOLDEN_FOUR, GOLDEN_LINES, write_data_dir
from vitalrecs.functions.format import six_decimals
from vitalrecs.functions.text import contains_text, strict_int
from vitalrecs.operators import cohorts as coh
from vitalrecs.operators.counts import conditional_ratio, count_by_key, join_counts
from vitalrecs.operators.ordering import count_desc_then_key, with_positions
from vitalrecs.operators.sketches import heavy_hitters
from vitalrecs.plans import cohort_reports as cr
from vitalrecs.schema import COLLEGE, EXPORT, RECORD_COLUMNS
from vitalrecs.sources import headers as hdr
from vitalrecs.sources.export import read_export, write_export
from vitalrecs.sources.layouts import load_layout, validate_lines
from vitalrecs.sources.tables import death_records


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return f"{data_root}/odd"


# ------------------------------------------------------------------ cohort membership

def _brute_member(row, cohort, bands=coh.STANDARD_BANDS):
    """Membership by direct reading of the band rules, one row at a time."""
    def between(v, lo, hi):
        return v is not None and not pd.isna(v) and lo <= v <= hi

    if cohort["age_band"] is not None:
        lo, hi = bands.age[cohort["age_band"]]
        if not between(row["age_bin_27"], lo, hi):
            return False
    race, hlo, hhi = bands.race[cohort["race_group"]]
    if pd.isna(row["race"]) or row["race"] != race or not between(row["hispanic_code"], hlo, hhi):
        return False
    (l89, h89), (l03, h03) = bands.education[cohort["education"]]
    flag = row["edu_flag"]
    if pd.isna(flag):
        return False
    ok = between(row["edu_1989"], l89, h89) if flag == 0 else between(row["edu_2003"], l03, h03)
    return ok and row["sex"] == cohort["sex"]


@pytest.mark.parametrize("with_age", [True, False])
def test_tagging_matches_brute_force(spark, odd_dir, with_age):
    records = death_records(spark, odd_dir)
    table = "cohorts_five" if with_age else "cohorts_four"
    lines = spark.read.parquet(f"{odd_dir}/{table}.parquet")
    parsed = coh.parse_cohort_lines(lines, with_age).where("valid").collect()
    cohorts = coh.cohort_table(lines, with_age)
    tagged = coh.tag_cohorts(records, cohorts).groupBy("cohort_id").count().collect()
    got = {r["cohort_id"]: r["count"] for r in tagged}
    rows = records.toPandas().to_dict("records")
    want = {}
    for c in parsed:
        n = sum(1 for r in rows if _brute_member(r, c.asDict()))
        if n:
            want[c["cohort_id"]] = n
    assert got == want


def test_salted_join_equals_broadcast_join(spark, odd_dir):
    records = death_records(spark, odd_dir)
    cohorts = cr.five_field_cohorts(spark, odd_dir)
    flags = {"n_match": contains_text("manner", "3")}
    small = coh.cohort_totals(records, cohorts, keys=("data_year",), flags=flags)
    salted = coh.cohort_totals(records, cohorts, keys=("data_year",), flags=flags, max_broadcast_rows=0)
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, salted.collect()))
    pairs = coh.tag_cohorts(records, cohorts)
    pairs_salted = coh.tag_cohorts(records, cohorts, max_broadcast_rows=0)
    assert sorted(map(tuple, pairs.collect())) == sorted(map(tuple, pairs_salted.collect()))


def test_cohort_file_validation(spark):
    # Made-up cohort lines with CRLF, a blank line, an unknown band, a padded sex and a repeat.
    lines = spark.createDataFrame(
        [(1, "a,young,white,higherEdu,M\r\n"), (2, ""), (3, "b,elderly,white,higherEdu,M"),
         (4, "c,old,black,noHigherEdu,F "), (5, "a,young,white,higherEdu,M"), (6, "d,young,white,higherEdu")],
        "line_no long, line string",
    )
    parsed = {r["cohort_id"]: r["valid"] for r in coh.parse_cohort_lines(lines, True).collect()}
    assert parsed == {1: True, 3: False, 4: False, 5: True, 6: False}
    with pytest.raises(ValueError):
        coh.cohort_table(lines, True, strict=True)
    assert coh.cohort_table(lines, True).count() == 2


# ------------------------------------------------------------------ counts and positions

def test_conditional_ratio_agrees_with_join_of_counts(spark, odd_dir):
    records = death_records(spark, odd_dir)
    hit = contains_text("manner", "2")
    ratio = conditional_ratio(records, "marital_status", hit).select("marital_status", "n_match", "n_total")
    subset = count_by_key(records.where(hit), "marital_status", name="n_match")
    total = count_by_key(records, "marital_status", name="n_total")
    paired = join_counts(subset, total, "marital_status")
    assert sorted(map(tuple, ratio.collect()), key=repr) == sorted(map(tuple, paired.collect()), key=repr)
    for r in ratio.collect():
        assert 0 < r["n_match"] <= r["n_total"]


def test_positions_match_a_sort(spark):
    rng = random.Random(3)
    # Made-up counts with ties and NULL keys, spread over many partitions.
    rows = [(rng.choice(["x", "y", None]), k if k % 7 else None, rng.randint(1, 5)) for k in range(400)]
    df = spark.createDataFrame(rows, "grp string, key int, n long").repartition(13)
    out = with_positions(df, count_desc_then_key("n", "key"), within=("grp",)).collect()
    for grp in ("x", "y", None):
        part = [r for r in out if r["grp"] == grp]
        expect = sorted(part, key=lambda r: (-r["n"], r["key"] is None, r["key"] if r["key"] is not None else 0))
        got = sorted(part, key=lambda r: r["pos"])
        assert [r["pos"] for r in got] == list(range(1, len(part) + 1))
        assert [(r["n"], r["key"]) for r in got] == [(r["n"], r["key"]) for r in expect]


def test_six_decimals_rounds_half_up(spark):
    rng = random.Random(3)
    pairs = [(1, 128), (3, 640), (7, 640), (1, 2), (2, 3), (0, 5), (5, 5), (1, 10**9)]
    pairs += [(rng.randint(0, d), d) for d in (rng.randint(1, 100_000) for _ in range(2000))]
    df = spark.createDataFrame([(i, n / d) for i, (n, d) in enumerate(pairs)], "i int, x double")
    got = [r[0] for r in df.orderBy("i").select(six_decimals(F.col("x"))).collect()]
    assert got[:3] == ["0.007813", "0.004687", "0.010937"]
    exact = [Decimal(n / d).quantize(Decimal("0.000001"), ROUND_HALF_UP) for n, d in pairs]
    assert got == [f"{value:f}" for value in exact]


# ------------------------------------------------------------------ line parsing

def test_strict_int_and_split(spark):
    # Made-up field texts, valid and invalid.
    texts = ["7", "-3", "007", " 7", "7.0", "", "NA", "x", "99999999999", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strict_int(F.col("t"))).collect()]
    assert got == [7, -3, 7, None, None, None, None, None, None, None]


def test_validation_reasons(spark):
    good = GOLDEN_LINES[0]
    # Made-up raw lines: CRLF, blank, short, bad int, header, quoted comma.
    lines = spark.createDataFrame(
        [("f", 1, good + "\r"), ("f", 2, ""), ("f", 3, "2005,1,2"), ("f", 4, good.replace(",22,", ",x,")),
         ("f", 5, "year,edu1989,edu2003,eduFlag,monthOfDeath,sex,age,ageBin52,ageBin27,maritalStatus,"
                  "dayOfWeek,manner,causeCode,causeBin352,causeBin113,causeBin39,race,hispanicCode"),
         ("f", 6, good.replace(",S,", ',"S,X",')), ("f", 7, "\r")],
        "file_name string, line_no long, line string",
    )
    reasons = {r["line_no"]: r["reason"] for r in validate_lines(lines, COLLEGE).collect()}
    assert reasons == {1: None, 2: "blank", 3: "short", 4: "bad_int", 5: "bad_int", 6: "bad_int", 7: "blank"}
    typed = {r["line_no"]: r for r in load_layout(lines, COLLEGE).collect()}
    assert set(typed) == {1, 3, 4, 5, 6}
    assert typed[1]["hispanic_code"] == 6 and typed[1]["data_year"] == 2005
    assert typed[3]["sex"] is None and typed[3]["edu_2003"] == 2


def test_export_round_trip(spark, odd_dir, tmp_path):
    records = death_records(spark, odd_dir)
    path = str(tmp_path / "export")
    write_export(records, path)
    back = read_export(spark, path)
    expect = records.select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) if c in ("sex", "marital_status", "manner", "cause_code")
          else F.col(c) for c in RECORD_COLUMNS]
    )
    assert back.columns == list(RECORD_COLUMNS)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, expect.collect()), key=repr)
    assert EXPORT.min_fields == 18


def test_header_repeats(spark):
    # Made-up header files: one clean with CRLF, one repeating a name.
    headers = spark.createDataFrame(
        [("a.csv", "Id,Sex,MannerOfDeath\r\n"), ("b.csv", "Id,Sex,Sex")], "file_name string, header string"
    )
    parsed = hdr.parse_header_file(headers).collect()
    assert {(r["file_name"], r["position"], r["name"]) for r in parsed} == {
        ("a.csv", 0, "Id"), ("a.csv", 1, "Sex"), ("a.csv", 2, "MannerOfDeath")
    }
    assert [r["file_name"] for r in hdr.header_errors(headers).collect()] == ["b.csv"]
    lines = spark.createDataFrame(
        [("a.csv", 1, "1,M,2\r"), ("a.csv", 2, "2,F"), ("b.csv", 1, "3,M,M")],
        "file_name string, line_no long, line string",
    )
    clean = hdr.scan_sidecar_header(lines.where("file_name = 'a.csv'"), headers)
    rows = {r["line_no"]: (r["Id"], r["Sex"], r["MannerOfDeath"]) for r in clean.collect()}
    assert rows == {1: ("1", "M", "2"), 2: ("2", "F", None)}
    with pytest.raises(Exception, match="repeats a name"):
        hdr.scan_sidecar_header(lines, headers, names=["Id", "Sex"]).select("Sex").collect()
    with pytest.raises(Exception, match="no header"):
        unnamed = lines.where("file_name = 'a.csv'")  # the other file's lines fail too, for the repeated name
        hdr.scan_sidecar_header(unnamed, headers.where("file_name = 'b.csv'"), names=["Id"]).select("Id").collect()


def test_ints_end_where_the_field_ends(spark):
    values = ["6", "-6", "6\r", "6\n", " 6", "6.0", "", "99999999999"]
    got = spark.createDataFrame([(v,) for v in values], "v string").select(strict_int(F.col("v"))).collect()
    assert [r[0] for r in got] == [6, -6, None, None, None, None, None, None]


def test_quarantine_writes_rejected_lines(spark, tmp_path):
    from vitalrecs.plans.file_reports import quarantine_malformed_lines

    # Made-up lines: one short, one blank.
    lines = [("a.csv", 1, "2007,x"), ("a.csv", 2, "\r")]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(
        str(tmp_path / "college_lines.parquet"))
    listed = quarantine_malformed_lines(spark, str(tmp_path), str(tmp_path / "out")).orderBy("line_no").collect()
    assert [tuple(r) for r in listed] == [("a.csv", 1, "short"), ("a.csv", 2, "blank")]
    written = spark.read.parquet(str(tmp_path / "out")).orderBy("line_no").collect()
    assert [(r["line"], r["reason"]) for r in written] == [("2007,x", "short"), ("\r", "blank")]


# ------------------------------------------------------------------ sketches and clustering

def test_heavy_hitters_bounds(spark):
    rng = random.Random(11)
    # Made-up skewed values: one value holds a third of the rows, thousands are rare.
    values = [0] * 30000 + [rng.randint(1, 20) for _ in range(30000)] + [rng.randint(21, 9000) for _ in range(30000)]
    values += [None] * 500
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(6)
    exact = pd.Series(values, dtype="float").fillna(-1).value_counts().to_dict()
    hits = {r["value"]: r["fraction"] for r in heavy_hitters(df, "v").collect()}
    total = len(values)
    for key, n in exact.items():
        share = n / total
        k = None if key == -1 else int(key)
        if share >= 0.01:
            assert k in hits and abs(hits[k] - share) <= 0.02 * share
        if share < 0.008:
            assert k not in hits


# ------------------------------------------------------------------ plans

def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cohort_plan_is_one_scan_with_broadcast(spark, odd_dir):
    plan = _plan(cr.cohort_probability(spark, odd_dir))
    assert plan.count("death_records.parquet") == 1
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_reach_the_scan(spark, odd_dir):
    from vitalrecs.plans import record_reports as rr

    plan = _plan(rr.filter_equals(spark, odd_dir))
    assert "PushedFilters: [IsNotNull(sex), IsNotNull(manner), EqualTo(sex,M), EqualTo(manner,3)]" in plan
    plan = _plan(rr.count_by_key(spark, odd_dir))
    assert "ReadSchema: struct<marital_status:string>" in plan


def test_golden_fixture_dir_builds(spark):
    root = write_data_dir(spark, GOLDEN_LINES, GOLDEN_FIVE, GOLDEN_FOUR)
    assert death_records(spark, root).count() == len(GOLDEN_LINES)


def test_quoted_fields_and_header_option(spark):
    row = GOLDEN_LINES[0].replace(",S,", ',"S,X",')
    header = "year,edu1989,edu2003,eduFlag,monthOfDeath,sex,age,ageBin52,ageBin27,maritalStatus," \
             "dayOfWeek,manner,causeCode,causeBin352,causeBin113,causeBin39,race,hispanicCode"
    # Made-up file: a header line, then a record whose marital field is quoted and holds a comma.
    lines = spark.createDataFrame([("f", 1, header), ("f", 2, row)], "file_name string, line_no long, line string")
    plain = {r["line_no"]: r["reason"] for r in validate_lines(lines, COLLEGE).collect()}
    assert plain == {1: "bad_int", 2: "bad_int"}
    quoted = validate_lines(lines, COLLEGE, quote='"', header=True).collect()
    assert [(r["line_no"], r["reason"], r["marital_status"]) for r in quoted] == [(2, None, "S,X")]


def test_match_modes(spark, odd_dir):
    from vitalrecs.plans import record_reports as rr

    contains = {r["marital_status"]: r["n_match"] for r in rr.manner_rate_by_category(spark, odd_dir).collect()}
    exact = {r["marital_status"]: r["n_match"]
             for r in rr.manner_rate_by_category(spark, odd_dir, match="exact", keep_zero=True).collect()}
    assert set(contains) <= set(exact)
    for k, v in contains.items():
        assert exact[k] <= v
    with pytest.raises(ValueError):
        rr.manner_rate_by_category(spark, odd_dir, match="prefix")


def _read_lines_in_order(spark, folder):
    """Text part files of one report folder, read file by file in name order."""
    import glob
    import os

    out = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8") as fh:
            out += fh.read().splitlines()
    return out


def test_written_reports_keep_line_order(spark, tmp_path):
    from vitalrecs.plans import exports

    root = write_data_dir(spark, GOLDEN_LINES, GOLDEN_FIVE, GOLDEN_FOUR)
    out = str(tmp_path / "cause")
    lines = exports.write_cause_report(spark, root, output_dir=out).collect()
    for year in (2005, 2006):
        want = [r["line"] for r in sorted((r for r in lines if r["data_year"] == year), key=lambda r: r["line_no"])]
        assert _read_lines_in_order(spark, f"{out}/data_year={year}") == want
    assert want[0] == "binID, count, fraction"
    out = str(tmp_path / "cohort")
    lines = exports.write_cohort_report(spark, root, output_dir=out).collect()
    want = [r["line"] for r in sorted(lines, key=lambda r: r["line_no"])]
    assert _read_lines_in_order(spark, out) == want
    # Cohort c has no members and keeps its line alone.
    assert want == [
        "binID, count, fraction",
        "a,white,higherEdu,M", "29, 3, 0.600000", "30, 2, 0.400000",
        "b,hispanic,noHigherEdu,F", "25, 1, 0.500000", "30, 1, 0.500000",
        "c,chinese,higherEdu,M",
    ]


def test_recommended_settings_scale_with_input():
    from vitalrecs.session import recommended_settings

    small = recommended_settings(10 * 1024**2, total_cores=8)
    large = recommended_settings(100 * 1024**4, total_cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(large["spark.sql.shuffle.partitions"]) == 409600
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_repartitioning_changes_nothing(spark, odd_dir):
    records = death_records(spark, odd_dir)
    cohorts = cr.four_field_cohorts(spark, odd_dir)
    flags = {"n_match": contains_text("manner", "1")}
    base = coh.cohort_totals(records, cohorts, keys=("cause_bin_39",), flags=flags)
    spread = coh.cohort_totals(records.repartition(37, "record_id"), cohorts, keys=("cause_bin_39",), flags=flags)
    one = coh.cohort_totals(records.coalesce(1), cohorts, keys=("cause_bin_39",), flags=flags)
    want = sorted(map(tuple, base.collect()), key=repr)
    assert sorted(map(tuple, spread.collect()), key=repr) == want
    assert sorted(map(tuple, one.collect()), key=repr) == want


def test_cohort_join_hashes_on_band_bits(spark, odd_dir):
    plan = _plan(cr.tag_cohorts(spark, odd_dir))
    join = next(line for line in plan.splitlines() if "BroadcastHashJoin" in line)
    assert "sex" in join and "_race_bit" in join and "_edu_bit" in join
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_strict_load_equals_ingest(spark, odd_dir):
    from vitalrecs.plans import file_reports as fr
    from vitalrecs.sources.layouts import quarantined_lines

    strict = fr.load_college_layout(spark, odd_dir, strict=True)
    lenient = fr.load_college_layout(spark, odd_dir)
    lines = spark.read.parquet(f"{odd_dir}/college_lines.parquet")
    rejected = quarantined_lines(lines, COLLEGE)
    assert strict.count() + rejected.count() == lines.count()
    assert strict.count() < lenient.count()
