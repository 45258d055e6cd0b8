"""Incremental reports and ingest over records that arrive as files."""

from vitalrecs.streaming.jobs import (
    StopAfterBatch,
    record_stream,
    running_counts,
    stream_cause_alerts,
    stream_cause_ranking,
    stream_cohort_cause_ranking,
    stream_cohort_probability,
    stream_count_by_month,
    stream_ingest_records,
)

__all__ = [
    "StopAfterBatch",
    "record_stream",
    "running_counts",
    "stream_cause_alerts",
    "stream_cause_ranking",
    "stream_cohort_cause_ranking",
    "stream_cohort_probability",
    "stream_count_by_month",
    "stream_ingest_records",
]
