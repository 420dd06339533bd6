"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from arborline.storage import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _get_checkpoint_folder(spark: SparkSession) -> Location:
    """Return this application's folder under ``spark.checkpoint.dir``, which may be unset only in local mode."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = context.getCheckpointDir()
    if configured_dir and Location(configured_dir).path.rstrip("/") + "/" not in (
        current_dir or ""
    ):
        context.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="arborline-"))
    return Location.of(context.getCheckpointDir())


def new_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path for a scratch folder on shared storage."""
    return _get_checkpoint_folder(spark) / f"{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint_eagerly(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` immediately so that downstream steps can reuse it without recomputation."""
    _get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``df`` like :func:`checkpoint_eagerly`, but as a Parquet table.

    Spark has accurate size statistics for Parquet, so a join broadcasts the table only if it is below the
    session's broadcast threshold, and shuffles it otherwise. Use this for indexes that grow with the data.
    """
    spark = df.sparkSession
    folder = new_scratch_folder(spark, "table")
    df.write.parquet(folder.uri, partitionBy=list(partition_by))
    return spark.read.schema(df.schema).parquet(folder.uri)
