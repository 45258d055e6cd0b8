"""Incremental reports over records that arrive as files.

Records land as Parquet files in a source folder; a Structured Streaming file
source picks them up in arrival order, a bounded number of files per
micro-batch, and the query's checkpoint makes a stopped job resume where it
left off.

Running counts are streaming aggregates in complete mode: Spark's state store
holds one row for each key, and every micro-batch appends the small table of
current counts to the output folder. A batch that is run again after a stop
starts from the same state and writes the same counts once more. Readers take
the newest batch's last attempt: the job goes on only after a complete one, so
whatever an earlier stop left half written is not read. Attempts are ordered by
the clock, which must not go back between a stop and the restart. There is no lateness cut-off: a row that
arrives years after its data year still counts. Cohort reports keep counts by
membership profile and join the cohorts to the final counts only.

The record table uses streaming deduplication on ``record_id`` and the
exactly-once Parquet file sink.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalrecs.functions.dates import utc_day
from vitalrecs.functions.text import contains_text, equals_text
from vitalrecs.operators import cohorts as coh
from vitalrecs.operators.counts import fraction, share_of_total
from vitalrecs.operators.ordering import count_desc_then_key, with_positions
from vitalrecs.schema import DEATH_RECORD_COLUMNS
from vitalrecs.session import ROCKSDB, STATE_STORE


USUAL_YEARS = 5
# The record table has a small file for each task, batch and data year, so it is read by size.
TABLE_BATCH_BYTES = 1 << 30


class StopAfterBatch(RuntimeError):
    """Raised on purpose to stop a job after a batch wrote its counts (for restart drills)."""


def record_stream(
    spark: SparkSession, source_dir: str, schema: T.StructType | None = None, files_per_batch: int = 1,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Records arriving as Parquet files in ``source_dir``, oldest files first.

    ``bytes_per_batch`` bounds a micro-batch by the size of its files instead of their number.
    """
    if schema is None:
        schema = spark.read.parquet(source_dir).schema
    limit = ("maxFilesPerTrigger", files_per_batch) if bytes_per_batch is None else ("maxBytesPerTrigger", bytes_per_batch)
    return spark.readStream.schema(schema).option(*limit).parquet(source_dir)


def record_table(output_dir: str) -> str:
    """Where :func:`stream_ingest_records` keeps the records of an output folder."""
    return f"{output_dir}/table"


def stream_ingest_records(
    spark: SparkSession, source_dir: str, output_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Append arriving records to a deduplicated record table; return the table.

    ``dropDuplicates("record_id")`` keeps the ids seen so far in the state
    store, so a copy is dropped however late it arrives; rows sharing a record
    id are equal, so keeping the first keeps the record unchanged. The ids grow
    with the table, so this job keeps them on disk, in RocksDB, whatever the
    session's state store is; a folder begun with another one goes on with that.
    The table is partitioned by data year.
    """
    table = record_table(output_dir)
    stream = record_stream(spark, source_dir, files_per_batch=files_per_batch)
    writer = (
        stream.dropDuplicates(["record_id"])
        .writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", f"{output_dir}/_checkpoint")
        .partitionBy("data_year")
        .outputMode("append")
        .trigger(availableNow=True)
    )
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = writer.start()  # the query keeps the settings it starts with
    finally:
        spark.conf.set(STATE_STORE, before)
    query.awaitTermination()
    return spark.read.schema(stream.schema).parquet(table).select(*DEATH_RECORD_COLUMNS)


def running_counts(
    counts: DataFrame, output_dir: str, stop_after_batches: int | None = None
) -> DataFrame:
    """Bring a streaming aggregate up to date with all files available now; return its counts.

    ``stop_after_batches`` ends the run early with :class:`StopAfterBatch`.
    """
    spark, results, handled = counts.sparkSession, f"{output_dir}/counts", []

    def write(current: DataFrame, batch_id: int) -> None:
        tagged = current.withColumns({"_batch": F.lit(int(batch_id)), "_attempt": F.lit(time.time_ns())})
        tagged.write.mode("append").parquet(results)
        handled.append(batch_id)
        if len(handled) == stop_after_batches:
            raise StopAfterBatch(f"stopped after batch {batch_id}")

    query = (
        counts.writeStream.foreachBatch(write)
        .outputMode("complete")
        .option("checkpointLocation", f"{output_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    schema = T.StructType([*counts.schema.fields, T.StructField("_batch", T.IntegerType()),
                           T.StructField("_attempt", T.LongType())])
    written = spark.read.schema(schema).parquet(results)
    newest = written.select(F.max(F.struct("_batch", "_attempt")).alias("newest")).first()["newest"]
    if newest is None:  # no row has met the report's condition yet
        return written.select(*counts.columns)
    return written.where((F.col("_batch") == newest[0]) & (F.col("_attempt") == newest[1])).select(*counts.columns)


def stream_count_by_month(
    spark: SparkSession, source_dir: str, output_dir: str, files_per_batch: int = 1,
    stop_after_batches: int | None = None,
) -> DataFrame:
    """Running counts of exact-manner-3 deaths per month of death."""
    records = record_stream(spark, source_dir, files_per_batch=files_per_batch)
    counts = records.where(equals_text("manner", "3")).groupBy("month_of_death").agg(F.count(F.lit(1)).alias("n"))
    return running_counts(counts, output_dir, stop_after_batches)


def stream_cause_ranking(
    spark: SparkSession, source_dir: str, output_dir: str, granularity: int = 113, files_per_batch: int = 1,
    stop_after_batches: int | None = None,
) -> DataFrame:
    """Running ranking of male deaths by cause, with shares of all male rows so far."""
    records = record_stream(spark, source_dir, files_per_batch=files_per_batch)
    counts = records.where(equals_text("sex", "M")).groupBy(
        F.col(f"cause_bin_{granularity}").alias("cause_bin")
    ).agg(F.count(F.lit(1)).alias("n"))
    shared = share_of_total(running_counts(counts, output_dir, stop_after_batches), ())
    return with_positions(shared, count_desc_then_key("n", "cause_bin"))


def stream_cohort_probability(
    spark: SparkSession, source_dir: str, output_dir: str, cohorts: DataFrame, event: Column | None = None,
    files_per_batch: int = 1, stop_after_batches: int | None = None,
) -> DataFrame:
    """Running per-cohort shares of members meeting ``event`` (default: manner contains 3)."""
    event = event if event is not None else contains_text("manner", "3")
    records = record_stream(spark, source_dir, files_per_batch=files_per_batch)
    profiles = running_counts(
        coh.member_profiles(records, flags={"n_match": event}), output_dir, stop_after_batches
    )
    totals = coh.profile_totals(profiles, cohorts, flags=("n_match",))
    full = coh.with_all_cohorts(totals, cohorts, ("n_match", "n_total"))
    return full.select(
        "cohort_id", "label", "n_match", "n_total", fraction(F.col("n_match"), F.col("n_total")).alias("fraction")
    )


def stream_cohort_cause_ranking(
    spark: SparkSession, source_dir: str, output_dir: str, cohorts: DataFrame, granularity: int = 39,
    files_per_batch: int = 1, stop_after_batches: int | None = None,
) -> DataFrame:
    """Running per-cohort cause ranking: each bin's member count, share of the cohort and rank."""
    bin_name = f"cause_bin_{granularity}"
    records = record_stream(spark, source_dir, files_per_batch=files_per_batch)
    profiles = running_counts(coh.member_profiles(records, keys=(bin_name,)), output_dir, stop_after_batches)
    counts = coh.profile_totals(profiles, cohorts, keys=(bin_name,)).select(
        "cohort_id", "label", F.col(bin_name).alias("cause_bin"), F.col("n_total").alias("n")
    )
    shared = share_of_total(counts, "cohort_id")
    ranked = with_positions(shared, count_desc_then_key("n", "cause_bin"), within=("cohort_id",))
    return ranked.select("cohort_id", "label", "cause_bin", "n", "fraction", "pos")


def _above_usual(n: Column, before: Column, years: Column) -> Column:
    """Whether ``n`` exceeds ``e + 3 * sqrt(e)`` for the mean ``e = before / years``, in whole numbers."""
    over = n * years - before
    return (over > 0) & (over * over > 9 * years * before)


def stream_cause_alerts(
    spark: SparkSession, source_dir: str, output_dir: str, files_per_batch: int = 1,
    stop_after_batches: int | None = None,
) -> DataFrame:
    """Months in which unusually many people died of a 39-bin cause, and when this became visible.

    A count is unusual above ``e + 3 * sqrt(e)`` for the mean ``e`` of the same
    month and cause over the ``USUAL_YEARS`` years before, or those since the
    first one. Deaths loaded after the year that follows their data year are
    late and count nowhere.

    Arriving records are deduplicated into the record table; a second stream
    reads that table and keeps one count for each month and cause. Both have
    their own durable progress. Only the deaths of unusual months are read
    again, to find the one with which the count passed its limit.
    """
    records = stream_ingest_records(spark, source_dir, f"{output_dir}/records", files_per_batch)
    cell = ["data_year", "month_of_death", "cause_bin"]

    def timely(deaths: DataFrame) -> DataFrame:
        coded = deaths.where("cause_bin_39 is not null and month_of_death between 1 and 12")
        in_time = F.year(utc_day(deaths, "loaded_at")) <= F.col("data_year") + 1
        return coded.where(in_time).select("data_year", "month_of_death", F.col("cause_bin_39").alias("cause_bin"), "loaded_at")

    arriving = record_stream(
        spark, record_table(f"{output_dir}/records"), records.schema, bytes_per_batch=TABLE_BATCH_BYTES
    )
    counts = running_counts(
        timely(arriving).groupBy(*cell).agg(F.count(F.lit(1)).alias("n")), f"{output_dir}/alerts", stop_after_batches
    )
    first = records.agg(F.min("data_year")).scalar()
    before = Window.partitionBy("month_of_death", "cause_bin").orderBy("data_year").rangeBetween(-USUAL_YEARS, -1)
    usual = counts.withColumns({
        "_before": F.coalesce(F.sum("n").over(before), F.lit(0)), "_years": F.least(F.lit(USUAL_YEARS), F.col("data_year") - first),
    })
    unusual = usual.where((F.col("_years") > 0) & _above_usual(F.col("n"), F.col("_before"), F.col("_years")))
    so_far = F.row_number().over(Window.partitionBy(*cell).orderBy("loaded_at"))
    passed = timely(records).join(unusual, cell).withColumn("_so_far", so_far).where(
        _above_usual(F.col("_so_far").cast("long"), F.col("_before"), F.col("_years"))
    )
    return passed.groupBy(*cell, "n", (F.col("_before") / F.col("_years")).alias("expected")).agg(F.min("loaded_at").alias("alert_at"))
