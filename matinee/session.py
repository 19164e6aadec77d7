"""SparkSession setup for the CLI, and accessors for the session configuration used by the library."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

HOT_KEY_ROWS = "spark.matinee.hotKeyRows"
TASK_ROWS = "spark.matinee.taskRows"

_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_session(
    app_name: str = "matinee", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and partition counts are left to ``spark-submit``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Use RocksDB because per-user and per-word streaming state outgrows the default on-heap state store.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Lets identical stages in iterative jobs reuse compiled code from the codegen cache.
        "spark.sql.codegen.useIdInClassName": "false",
        # Recording the Python call site of every column expression dominates planning time for wide queries.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(spark: SparkSession, num_rows: int) -> int:
    """Estimate the number of partitions needed to sort or group ``num_rows`` rows in memory.

    Spark sizes partitions by compressed bytes, but rows of a few IDs take over ten times that in task memory.
    """
    required_partitions = math.ceil(num_rows / int(spark.conf.get(TASK_ROWS, "500000")))
    return max(
        required_partitions,
        min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
    )


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count below which a key is never worth splitting across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, "10000"))
