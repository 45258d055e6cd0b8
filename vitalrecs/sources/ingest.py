"""Ingest of raw line files into the typed record table, with a quarantine.

One parse, one write: every line is validated and typed in a single scan and
written once, partitioned by ``outcome`` (``loaded`` or ``quarantine``) and
then by ``data_year``. The typed table is the ``outcome=loaded`` folder,
partitioned by data year; the quarantine is the ``outcome=quarantine``
folder with each rejected line's file, number, reason and unchanged text. The
per-file audit (lines read, loaded and rejected per reason) is an aggregate
over the written table that reads only three columns; it is written beside
it, one row per file.

Incremental ingest treats each distinct ``file_name`` as an arriving file and
commits whole files in name order. Every commit writes its files under a
fresh attempt folder and then appends the file names, batch and attempt to a
commit log; readers take only logged attempts, so a run stopped between the
two steps leaves an attempt nobody reads, and the restarted run re-ingests
those files under a new attempt. Nothing is deleted or overwritten.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalrecs.operators.ordering import key_order, with_positions
from vitalrecs.schema import LINE_KEY_COLUMNS, RECORD_COLUMNS, TYPED_LINE_COLUMNS, Layout
from vitalrecs.sources.layouts import REJECT_REASONS, validate_lines
from vitalrecs.storage import broadcast_if_small


@dataclass(frozen=True)
class IngestResult:
    """The written typed table, quarantine and per-file audit of one ingest."""

    path: str
    typed: DataFrame
    quarantine: DataFrame
    audit: DataFrame


def staged_lines(
    lines: DataFrame, layout: Layout | str, quote: str | None = None, header: bool = False
) -> DataFrame:
    """Every line typed and classified, ready to be written once."""
    checked = validate_lines(lines, layout, quote, header)
    loaded = F.col("reason").isNull()
    return checked.select(
        *LINE_KEY_COLUMNS,
        *[c for c in RECORD_COLUMNS if c != "data_year"],
        "reason",
        F.when(loaded, F.lit(None).cast("string")).otherwise(F.col("line")).alias("line"),
        F.when(loaded, F.lit("loaded")).otherwise(F.lit("quarantine")).alias("outcome"),
        # A rejected line's year may be any number, so it names no folder.
        F.when(loaded, F.col("data_year")).alias("data_year"),
    )


def _staged_schema(lines: DataFrame, layout: Layout | str) -> T.StructType:
    return staged_lines(lines, layout).schema


def audit_of(staged: DataFrame) -> DataFrame:
    """Per file: lines read, loaded and rejected per reason."""
    return staged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("outcome") == "loaded").alias("n_loaded"),
        *[F.count_if(F.col("reason") == r).alias(f"n_{r}") for r in REJECT_REASONS],
    )


def read_ingest(spark: SparkSession, path: str, schema: T.StructType) -> IngestResult:
    """Open the typed table, quarantine and audit of an ingest folder."""
    staged = spark.read.schema(schema).parquet(f"{path}/lines")
    typed = staged.where(F.col("outcome") == "loaded").select(*TYPED_LINE_COLUMNS)
    quarantine = staged.where(F.col("outcome") == "quarantine").select(*LINE_KEY_COLUMNS, "reason", "line")
    return IngestResult(path, typed, quarantine, spark.read.parquet(f"{path}/audit"))


def ingest_lines(
    lines: DataFrame,
    layout: Layout | str,
    output_dir: str,
    quote: str | None = None,
    header: bool = False,
    balance_files: bool = True,
) -> IngestResult:
    """Validate, type and write all lines in one pass, then write the per-file audit.

    ``<output_dir>/lines`` holds every line partitioned by outcome and data
    year (typed table and quarantine); ``<output_dir>/audit`` holds the
    per-file counts, aggregated from the written lines (two columns read).
    """
    spark = lines.sparkSession
    staged = staged_lines(lines, layout, quote, header)
    write_partitioned(staged, f"{output_dir}/lines", balance_files)
    written = spark.read.schema(staged.schema).parquet(f"{output_dir}/lines")
    audit_of(written).write.mode("errorifexists").parquet(f"{output_dir}/audit")
    return read_ingest(spark, output_dir, staged.schema)


def write_partitioned(staged: DataFrame, path: str, balance_files: bool = True) -> None:
    """Write staged lines partitioned by outcome and data year, with well-sized files.

    With ``balance_files`` a rebalance hint groups rows by the partition
    columns so each task writes few folders, while adaptive execution splits
    a data year that holds a large share of the rows into several tasks and
    merges small ones. It costs a shuffle; without it every input split
    writes a file into every folder it has rows for, which is cheap only when
    the input is already clustered by year (one year per delivered file).
    """
    out = staged.hint("rebalance", "outcome", "data_year") if balance_files else staged
    out.write.mode("errorifexists").partitionBy("outcome", "data_year").parquet(path)


# ---------------------------------------------------------------- incremental ingest

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("batch", T.IntegerType()),
        T.StructField("attempt", T.StringType()),
    ]
)


def _read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    try:
        return spark.read.schema(_LOG_SCHEMA).parquet(log_dir)
    except Exception as err:  # the log folder does not exist before the first commit
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], _LOG_SCHEMA)
        raise


def committed_files(spark: SparkSession, output_dir: str) -> DataFrame:
    """The commit log: one row per committed file with its batch and attempt."""
    return _read_log(spark, f"{output_dir}/_commits")


def log_commit(names: DataFrame, batch: int, attempt: str, log_dir: str) -> None:
    """Append a commit's file names to the log, in one file, so that it shows whole or not at all.

    The names meet in one task only after they are worked out: a single task for
    all of it would hold the sort and join buffers of every partition at once.
    """
    entry = names.select("file_name", F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"))
    entry.repartition(1).write.mode("append").parquet(log_dir)


def incremental_ingest(
    lines: DataFrame,
    layout: Layout | str,
    output_dir: str,
    max_lines_per_commit: int = 500_000_000,
    files_per_commit: int | None = None,
    max_commits: int | None = None,
) -> IngestResult:
    """Ingest the files not yet committed, whole files in name order, and return the committed tables.

    Pending files are numbered in name order by Spark and taken in commits of
    ``files_per_commit`` files; by default as many as hold about
    ``max_lines_per_commit`` lines at the mean file length. A commit scans the
    range of names that it covers; when the lines table is clustered by file
    (as landed files are), Parquet statistics skip the other files, so a full
    backfill reads each line about once. File names stay in Spark tables.
    ``max_commits`` stops after that many commits, leaving the rest for the
    next run. Re-running after any stop finishes the remaining files; each
    accepted line ends up in the typed table exactly once.
    """
    spark = lines.sparkSession
    log_dir = f"{output_dir}/_commits"
    log = _read_log(spark, log_dir)
    sizes = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("_n"))
    pending = with_positions(sizes.join(log, "file_name", "left_anti"), key_order("file_name"))
    n_files, n_lines = pending.agg(F.count(F.lit(1)), F.sum("_n")).first()
    per_commit = files_per_commit or max(1, max_lines_per_commit * n_files // max(n_lines or 0, 1))
    commits = math.ceil(n_files / per_commit)
    last = log.agg(F.max("batch")).first()[0]
    batch = -1 if last is None else int(last)
    for done in range(commits if max_commits is None else min(commits, max_commits)):
        batch += 1
        attempt = uuid.uuid4().hex[:12]
        names = pending.where(F.col("pos").between(done * per_commit + 1, (done + 1) * per_commit)).select("file_name")
        first_name, last_name = names.agg(F.min("file_name"), F.max("file_name")).first()
        small, _ = broadcast_if_small(names)
        part = lines.where(F.col("file_name").between(first_name, last_name)).join(small, "file_name", "left_semi")
        write_partitioned(staged_lines(part, layout), f"{output_dir}/data/batch={batch}/attempt={attempt}")
        log_commit(names, batch, attempt, log_dir)
    return read_incremental(spark, output_dir, _staged_schema(lines, layout))


def read_incremental(spark: SparkSession, output_dir: str, staged_schema: T.StructType) -> IngestResult:
    """The tables of an incremental ingest, restricted to committed attempts."""
    log = _read_log(spark, f"{output_dir}/_commits")
    attempts = log.select("batch", "attempt").distinct()
    schema = T.StructType(
        list(staged_schema.fields)
        + [T.StructField("batch", T.IntegerType()), T.StructField("attempt", T.StringType())]
    )
    data_dir = f"{output_dir}/data"
    if log.limit(1).count() == 0:
        staged = spark.createDataFrame([], schema)
    else:
        staged = spark.read.schema(schema).option("basePath", data_dir).parquet(data_dir)
        small, _ = broadcast_if_small(attempts)
        staged = staged.join(small, ["batch", "attempt"], "left_semi")
    typed = staged.where(F.col("outcome") == "loaded").select(*TYPED_LINE_COLUMNS)
    quarantine = staged.where(F.col("outcome") == "quarantine").select(*LINE_KEY_COLUMNS, "reason", "line")
    return IngestResult(output_dir, typed, quarantine, audit_of(staged))
