"""Spark session configuration and tuning defaults."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings required at scale that can also be applied to a running session.
_SCALE_SETTINGS = {
    # A single property, guest or booking can account for a third of the rows. Split skewed join
    # partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state never expires, so store it off-heap in RocksDB and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
SETTINGS = _SCALE_SETTINGS | {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # 1 MB of compressed JSON takes seconds to process, so even small partitions are worth running in parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "200k",
    # Listing ten years of monthly partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Each job runs dozens of query plans, so keep codegen compilation fast and cache the results.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM won't JIT-compile larger methods, and interpreting them is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a Python call site for each expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Data expands about 15x between reading stays and sorting their exploded nights. Scale the file open cost
# down with the split size so each task still reads the same number of small files.
MAX_PARTITION_BYTES = 32 * 2**20
_FILE_SPLIT_LIMITS = {
    "spark.sql.files.maxPartitionBytes": MAX_PARTITION_BYTES,
    "spark.sql.files.openCostInBytes": MAX_PARTITION_BYTES // 32,
}


def apply_scale_defaults(spark: SparkSession) -> None:
    """Apply the scale settings to an existing session without overriding explicitly configured values."""
    for key, value in _SCALE_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file split sizes so each task can sort in memory. Values below the cap are preserved."""
    keys_over_limit = [
        key
        for key, limit in _FILE_SPLIT_LIMITS.items()
        if _parse_bytes(spark.conf.get(key)) > limit
    ]
    original_settings = {key: spark.conf.get(key) for key in keys_over_limit}
    try:
        for key in keys_over_limit:
            spark.conf.set(key, _FILE_SPLIT_LIMITS[key])
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def build_session(
    name: str = "staylytics", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master, memory and partition counts are left to the caller."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
