"""Text files of several kinds read by path, in one piece and in many."""

from __future__ import annotations

from pyspark.sql import functions as F
import pytest

from vitalrecs.operators.cohorts import cohort_table
from vitalrecs.plans.field_reports import FieldReport, run_field_reports
from vitalrecs.schema import COLLEGE
from vitalrecs.sources.layouts import load_layout
from vitalrecs.sources.text_files import headers_of, read_lines


def _rows(df):
    return sorted(tuple(r) for r in df.select("file_name", "line_no", "line").collect())


def test_only_line_feeds_end_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("x\r\n\n ä \nx\r\nlast".encode())
    (tmp_path / "b.csv").write_bytes(b"one\n")
    (tmp_path / "c.csv").write_bytes(b"")
    assert _rows(read_lines(spark, str(tmp_path))) == [
        ("a.csv", 1, "x\r"), ("a.csv", 2, ""), ("a.csv", 3, " ä "), ("a.csv", 4, "x\r"), ("a.csv", 5, "last"),
        ("b.csv", 1, "one"),
    ]


def test_large_files_are_numbered_across_their_blocks(spark, tmp_path):
    for name in ("a", "b"):
        (tmp_path / name).write_text("".join(f"{name}{i}\n" for i in range(1, 3001)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        got = read_lines(spark, str(tmp_path))
        assert got.count() == 6000
        assert got.where(F.concat("file_name", "line_no") != F.col("line")).isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_loaders_and_reports_run_on_files(spark, tmp_path):
    for folder in ("data", "headers", "cohorts", "college"):
        (tmp_path / folder).mkdir()
    # Made-up records of three named fields, and one year-first line.
    (tmp_path / "data/y1").write_bytes(b"1,M,2\r\n2,M,1\r\n\r\n3,F\r\n4,,2\r\n")
    (tmp_path / "headers/y1").write_bytes(b"Id,Sex,Manner\r\n")
    (tmp_path / "cohorts/four").write_bytes(b"a,white,higherEdu,M\r\nb,unknown,higherEdu,M\r\n")
    (tmp_path / "college/y1").write_bytes(b"2005,0,6,1,1,M,22,30,10,S,1,3,X95,300,100,30,1,6\r\n")

    headers = headers_of(read_lines(spark, f"{tmp_path}/headers"))
    lines = read_lines(spark, f"{tmp_path}/data")
    got = run_field_reports(lines, headers, [FieldReport("r", "Sex", {"Manner": "2"})])
    assert sorted(tuple(r) for r in got.collect()) == [("r", "Sex", "", 1, 1, 1.0), ("r", "Sex", "M", 1, 2, 0.5)]
    assert [r["label"] for r in cohort_table(read_lines(spark, f"{tmp_path}/cohorts"), with_age=False).collect()] == ["a"]
    record = load_layout(read_lines(spark, f"{tmp_path}/college"), COLLEGE).first()
    assert (record["data_year"], record["sex"], record["hispanic_code"]) == (2005, "M", 6)


def test_wrong_headers_and_fields_are_errors(spark):
    lines = spark.createDataFrame([("f", 1, "M,2")], "file_name string, line_no long, line string")
    header = "file_name string, header string"
    report = [FieldReport("r", "Sex", {"Manner": "2"})]
    with pytest.raises(ValueError, match="Colour"):
        run_field_reports(lines, spark.createDataFrame([("f", "Sex,Manner")], header), [FieldReport("r", "Colour", {})])
    for headers in ([("other", "Sex,Manner")], [("f", "Sex,Manner,Sex"), ("g", "Sex,Manner")]):
        with pytest.raises(Exception, match="header"):
            run_field_reports(lines, spark.createDataFrame(headers, header), report).collect()
