"""Working space that outlives any executor: the shared folder named by `spark.checkpoint.dir`."""

import atexit
import re
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Most tables here consist largely of hex IDs and JSON strings, which the default codec compresses far less well.
COMPACT_CODEC = "zstd"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured_dir or _get_temp_dir(sc.master))
    return sc.getCheckpointDir()


def _get_temp_dir(master: str) -> str:
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="staylytics-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage. Use this for results that are read repeatedly."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(
    df: DataFrame, spark: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Write `df` to scratch storage as Parquet and read it back, in another session if one is given.

    Unlike a checkpoint, a Parquet table gives the planner accurate size statistics. Joins broadcast it
    when it is below the broadcast threshold and shuffle it otherwise.
    """
    spark = spark or df.sparkSession
    location = new_scratch_path(spark, "table")
    df.write.parquet(location, compression=compression)
    return spark.read.schema(df.schema).parquet(location)
