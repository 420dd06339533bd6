"""Replay a stored table through a streaming job in arrival order, for backfills and testing."""

import itertools

from pyspark.sql import DataFrame

from arborline.scratch import new_scratch_folder
from arborline.streaming.job import StreamJob, read_update_stream

DEFAULT_BATCH_COUNT = 3


def split_by_arrival_time(
    df: DataFrame, timestamp_col: str, num_batches: int = DEFAULT_BATCH_COUNT
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` equal time ranges of ``timestamp_col``, which must be non-null."""
    min_us, max_us = df.selectExpr(
        *(f"coalesce(unix_micros({agg}({timestamp_col})), 0)" for agg in ("min", "max"))
    ).first()
    bounds = [
        f"timestamp_micros({min_us + (max_us + 1 - min_us) * i // num_batches})"
        for i in range(num_batches + 1)
    ]
    return [
        df.where(f"{timestamp_col} >= {start} AND {timestamp_col} < {end}")
        for start, end in itertools.pairwise(bounds)
    ]


def replay_updates(
    job: StreamJob, updates: DataFrame, batches: int = DEFAULT_BATCH_COUNT
) -> DataFrame:
    """Write the updates unchanged to a landing directory, one batch at a time, and return the job's result.

    The job resumes from its checkpoint after each write, so it always processes the batches in order.
    """
    landing_dir = new_scratch_folder(job.spark, "inbox")
    for batch_df in split_by_arrival_time(updates, "received_at", batches):
        batch_df.write.parquet(landing_dir.uri, mode="append")
        job.drain(read_update_stream(job.spark, landing_dir))
    return job.result()
