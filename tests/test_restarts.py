"""Stopped and restarted jobs end with the same tables as one uninterrupted run."""

from __future__ import annotations

import tempfile

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.compare import assert_same
from vitalrecs.operators.counts import count_by_key
from vitalrecs.plans import cohort_reports as cr
from vitalrecs.schema import COLLEGE
from vitalrecs.sources import ingest as ing
from vitalrecs.sources.tables import death_records, read_table
from vitalrecs.streaming import jobs


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return f"{data_root}/odd"


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_incremental_ingest_resumes(spark, odd_dir):
    lines = read_table(spark, odd_dir, "college_lines")
    full = ing.ingest_lines(lines, COLLEGE, tempfile.mkdtemp(prefix="full-") + "/out")
    out = tempfile.mkdtemp(prefix="incr-") + "/out"
    first = ing.incremental_ingest(lines, COLLEGE, out, files_per_commit=3, max_commits=2)
    assert first.typed.select("file_name").distinct().count() <= 6
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    log = sorted((r["batch"], r["file_name"]) for r in ing.committed_files(spark, out).collect())
    assert log == [(i // 3, name) for i, name in enumerate(names[:6])]
    # A run that wrote its files but stopped before logging the commit leaves an attempt nobody reads.
    orphan = ing.staged_lines(lines.where(F.col("file_name") == lines.first()["file_name"]), COLLEGE)
    orphan.write.partitionBy("outcome", "data_year").parquet(f"{out}/data/batch=99/attempt=orphan")
    done = ing.incremental_ingest(lines, COLLEGE, out, files_per_commit=3)
    assert _sorted(done.typed) == _sorted(full.typed)
    assert _sorted(done.quarantine) == _sorted(full.quarantine)
    # By default a commit takes about as many lines as it may, in whole files.
    by_lines = tempfile.mkdtemp(prefix="incr-") + "/out"
    ing.incremental_ingest(lines, COLLEGE, by_lines, max_lines_per_commit=lines.count() // 2)
    assert ing.committed_files(spark, by_lines).select("batch").distinct().count() in (2, 3)
    again = ing.incremental_ingest(lines, COLLEGE, out, files_per_commit=3)
    assert again.typed.count() == full.typed.count()
    audit = {r["file_name"]: r for r in done.audit.collect()}
    for r in audit.values():
        assert r["n_lines"] == r["n_loaded"] + r["n_blank"] + r["n_short"] + r["n_bad_int"]


def test_a_commit_is_one_file_worked_out_in_many_tasks(spark, tmp_path):
    task = F.udf(lambda _: str(TaskContext.get().taskAttemptId()))
    names = spark.range(0, 40, 1, 8).select(task("id").alias("file_name"))
    ing.log_commit(names, 0, "first", str(tmp_path / "log"))
    assert len(list((tmp_path / "log").glob("*.parquet"))) == 1
    assert spark.read.parquet(str(tmp_path / "log")).select("file_name").distinct().count() == 8


def _stage(spark, data_dir):
    """Cut death_records into files by load year, oldest first (input built for the test)."""
    src = tempfile.mkdtemp(prefix="arrivals-") + "/src"
    records = death_records(spark, data_dir)
    years = sorted(r[0] for r in records.select(F.year("loaded_at")).distinct().collect())
    for y in years:
        records.where(F.year("loaded_at") == y).coalesce(1).write.mode("append").parquet(src)
    return src, len(years)


def _run_with_stop(run):
    with pytest.raises(Exception) as err:
        run(1)
    assert "stopped after batch" in str(err.value)
    return run(None)


def test_stream_ingest_survives_restart(spark, odd_dir):
    records = death_records(spark, odd_dir)
    years = sorted(r[0] for r in records.select(F.year("loaded_at")).distinct().collect())
    src = tempfile.mkdtemp(prefix="arrivals-") + "/src"
    out = tempfile.mkdtemp(prefix="stream-ingest-") + "/out"
    half = len(years) // 2
    # First run sees the early arrivals only; the restarted run picks up the rest.
    for y in years[:half]:
        records.where(F.year("loaded_at") == y).coalesce(1).write.mode("append").parquet(src)
    first = jobs.stream_ingest_records(spark, src, out, files_per_batch=2)
    assert first.count() == first.select("record_id").distinct().count()
    for y in years[half:]:
        records.where(F.year("loaded_at") == y).coalesce(1).write.mode("append").parquet(src)
    table = jobs.stream_ingest_records(spark, src, out, files_per_batch=2)
    assert _sorted(table) == _sorted(records.dropDuplicates())
    assert table.count() == table.select("record_id").distinct().count()


def test_stream_ingest_keeps_its_ids_on_disk(spark, tmp_path, monkeypatch):
    src, heap, disk = str(tmp_path / "src"), spark.conf.get(jobs.STATE_STORE), jobs.ROCKSDB
    assert heap != disk

    def ingest(out, first_id):
        rows = spark.range(first_id, first_id + 20).selectExpr("id div 2 as record_id", "2010 as data_year")
        others = [c for c in jobs.DEATH_RECORD_COLUMNS if c not in rows.columns]
        rows.select("*", *(F.lit(0).alias(c) for c in others)).write.mode("append").parquet(src)
        table = jobs.stream_ingest_records(spark, src, str(tmp_path / out), files_per_batch=50)
        assert spark.conf.get(jobs.STATE_STORE) == heap
        offsets = spark.read.text(str(tmp_path / out / "_checkpoint" / "offsets"))
        return table.count(), *(offsets.where(F.col("value").contains(store)).count() for store in (disk, heap))

    assert ingest("new", 0) == (10, 1, 0)
    # A folder that was begun with ids in memory can still be continued.
    with monkeypatch.context() as earlier:
        earlier.setattr(jobs, "ROCKSDB", heap)
        assert ingest("old", 10) == (15, 0, 1)
    assert ingest("old", 20) == (20, 0, 2)


def test_stream_counts_survive_restart(spark, odd_dir):
    src, _ = _stage(spark, odd_dir)
    out = tempfile.mkdtemp(prefix="stream-months-") + "/out"
    got = _run_with_stop(lambda stop: jobs.stream_count_by_month(spark, src, out, files_per_batch=2,
                                                                  stop_after_batches=stop))
    records = death_records(spark, odd_dir)
    want = count_by_key(records.where(F.col("manner") == "3"), "month_of_death")
    assert_same(got.collect(), want.collect(), got.columns)


def test_stream_ranking_and_cohorts_match_batch(spark, odd_dir):
    from vitalrecs.plans import record_reports as rr

    src, _ = _stage(spark, odd_dir)
    out = tempfile.mkdtemp(prefix="stream-rank-") + "/out"
    got = _run_with_stop(lambda stop: jobs.stream_cause_ranking(spark, src, out, stop_after_batches=stop))
    assert_same(got.collect(), rr.cause_ranking(spark, odd_dir).collect(), got.columns)
    out = tempfile.mkdtemp(prefix="stream-cohorts-") + "/out"
    cohorts = cr.five_field_cohorts(spark, odd_dir)
    got = _run_with_stop(lambda stop: jobs.stream_cohort_probability(spark, src, out, cohorts,
                                                                      stop_after_batches=stop))
    assert_same(got.collect(), cr.cohort_probability(spark, odd_dir).collect(), got.columns)


def test_written_audit_matches_direct_audit(spark, odd_dir):
    from vitalrecs.sources.layouts import load_audit

    lines = read_table(spark, odd_dir, "college_lines")
    result = ing.ingest_lines(lines, COLLEGE, tempfile.mkdtemp(prefix="audit-") + "/out")
    assert _sorted(result.audit.select(*load_audit(lines, COLLEGE).columns)) == _sorted(load_audit(lines, COLLEGE))
    assert result.typed.count() + result.quarantine.count() == lines.count()


def test_stream_cohort_cause_ranking_matches_batch(spark, odd_dir):
    src, _ = _stage(spark, odd_dir)
    out = tempfile.mkdtemp(prefix="stream-cohort-causes-") + "/out"
    cohorts = cr.four_field_cohorts(spark, odd_dir)
    got = _run_with_stop(lambda stop: jobs.stream_cohort_cause_ranking(spark, src, out, cohorts,
                                                                        stop_after_batches=stop))
    assert_same(got.collect(), cr.cause_ranking_by_cohort(spark, odd_dir).collect(), got.columns)


def test_counts_go_on_with_later_arrivals(spark, odd_dir):
    records = death_records(spark, odd_dir)
    src = tempfile.mkdtemp(prefix="arrivals-") + "/src"
    out = tempfile.mkdtemp(prefix="stream-later-") + "/out"
    want = count_by_key(records.where(F.col("manner") == "3"), "month_of_death")
    early = F.year("loaded_at") < 2010
    records.where(early).write.mode("append").parquet(src)
    first = jobs.stream_count_by_month(spark, src, out, files_per_batch=50)
    assert first.count() > 0
    records.where(~early).write.mode("append").parquet(src)
    for _ in range(2):  # the second run finds nothing new
        got = jobs.stream_count_by_month(spark, src, out, files_per_batch=50)
        assert_same(got.collect(), want.collect(), got.columns)
