"""Suggested Spark settings for running the reports at a given input size.

The library never creates or changes a session; callers pass these settings
to their session builder. Shuffle partitions are sized so that each holds
about ``target_partition_bytes`` of shuffled data, and adaptive execution is
on so Spark coalesces small partitions, splits skewed ones and re-plans joins
from runtime sizes.
"""

from __future__ import annotations

import math

MIB = 1024 * 1024
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def recommended_settings(
    input_bytes: int,
    total_cores: int,
    target_partition_bytes: int = 256 * MIB,
    max_split_bytes: int = 256 * MIB,
) -> dict[str, str]:
    """Spark settings for reports over ``input_bytes`` of Parquet on ``total_cores`` cores."""
    partitions = max(total_cores * 2, math.ceil(input_bytes / target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(max_split_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MIB),
        "spark.sql.session.timeZone": "UTC",
        # Let Spark delete checkpoint files of ranking steps once nothing references them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Streaming deduplication keeps every record id seen; RocksDB keeps that state on disk.
        STATE_STORE: ROCKSDB,
    }
