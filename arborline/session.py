"""SparkSession setup for the CLI, and helpers for running independent actions concurrently."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings are optional; the jobs also run in a caller-provided session.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM does not JIT-compile larger methods, so such stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Iterative and streaming jobs reuse more generated classes than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Lets streaming queries share generated classes and Python workers with the rest of the application.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
# Without Hadoop's native library, every checksum file and rename on a local disk spawns a shell process.
LOCAL_SPARK_CONF = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    local_conf = LOCAL_SPARK_CONF if (master or "").startswith("local") else {}
    builder = SparkSession.builder.appName("arborline").config(
        map={**DEFAULT_SPARK_CONF, **local_conf, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


_conf_override_counts: Counter[tuple[int, str]] = Counter()
_conf_override_lock = threading.Lock()


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` to unset config keys. Each key is reference-counted and unset when its last user exits."""
    with _conf_override_lock:
        override_keys = [
            key
            for key in settings
            if _conf_override_counts[id(spark), key]
            or spark.conf.get(key, None) is None
        ]
        for key in override_keys:
            _conf_override_counts[id(spark), key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _conf_override_lock:
            for key in override_keys:
                _conf_override_counts[id(spark), key] -= 1
                if not _conf_override_counts[id(spark), key]:
                    spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave cores idle.

    Returns the results in input order. An exception is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
