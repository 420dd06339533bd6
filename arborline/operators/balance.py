"""Repartitioning helpers that spread expensive per-row work across all cores without shuffling large inputs."""

import math

from pyspark.sql import DataFrame

# A file that is read whole can be up to 2 GB, the size of this many default scan partitions.
MAX_FILE_SIZE_IN_TASKS = 16


def repartition_scan(scan: DataFrame) -> DataFrame:
    """Repartition a file scan to the number of cores if it has fewer partitions than that."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan if scan.rdd.getNumPartitions() >= cores else scan.repartition(cores)


def repartition_file_records(records: DataFrame, files: DataFrame) -> DataFrame:
    """Repartition records parsed from whole ``files``, unless the scan is too large for one file to be a straggler."""
    cores = files.sparkSession.sparkContext.defaultParallelism
    n_scan_partitions = files.rdd.getNumPartitions()
    # Round up to a multiple of the core count: partitions are equal in size, so a partial last wave leaves cores idle.
    n_partitions = cores * max(math.ceil(n_scan_partitions / cores), 1)
    return (
        records
        if n_scan_partitions >= MAX_FILE_SIZE_IN_TASKS * cores
        else records.repartition(n_partitions)
    )
