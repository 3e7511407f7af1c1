"""Spark settings sized to the data a job reads.

The operators do not hard-code partition counts: adaptive query execution
starts from a generous number of shuffle partitions and coalesces them to
the advisory size at run time, and splits skewed join partitions. What the
job has to supply is the scale: how many partitions to start from, and how
large a file split may be, so every task's share fits in executor memory.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

# Target bytes per task: large enough to amortise task start-up, small enough to sort in memory.
ADVISORY_PARTITION_BYTES = 256 * 1024 * 1024
# Largest file split read by one task.
MAX_SPLIT_BYTES = 512 * 1024 * 1024
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def settings_for(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Runtime SQL settings for a job reading ``input_bytes`` on ``total_cores`` cores.

    Shuffles start from enough partitions for ``input_bytes`` at the advisory
    size (at least two waves of tasks), and AQE coalesces them down when a
    stage turns out smaller, so the same settings suit every query of a run.
    """
    by_size = math.ceil(input_bytes / ADVISORY_PARTITION_BYTES)
    initial = max(2 * total_cores, by_size)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(initial),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(initial),
        "spark.sql.files.maxPartitionBytes": str(MAX_SPLIT_BYTES),
        "spark.sql.session.timeZone": "UTC",
        # Streaming state (open hours and their transactions) in RocksDB on local disk,
        # checkpointed incrementally, instead of on the executor heap.
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set runtime SQL settings on an existing session."""
    for key, value in settings.items():
        spark.conf.set(key, value)
