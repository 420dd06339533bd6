"""List and read directories as DataFrames with one row per file, the input format of the ingest jobs.

Spark's built-in file source skips empty files and names that start with '_' or '.', and in streaming mode it reads
each path only once. Here the executors list and read files directly, so that no file is missed.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from arborline.functions.sql import literal
from arborline.operators.keyed import union_all
from arborline.scratch import checkpoint_eagerly
from arborline.storage import Location, PathLike

BYTES_PER_TASK = 128 << 20
BYTES_PER_BATCH = 8 << 20
# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
FILE_OPEN_COST_BYTES = 16 << 10

_FILE_LISTING_SCHEMA = pa.schema(
    {"file_path": pa.string(), "modified_us": pa.int64(), "size": pa.int64()}
)
_FILE_CONTENT_SCHEMA = _FILE_LISTING_SCHEMA.append(pa.field("file_bytes", pa.binary()))
# A filename like "trees@1577836800000000_17.csv" encodes the landing timestamp in microseconds and the file ID.
_FILENAME_STAMP_PATTERN = r"@(-?\d+)_(-?\d+)\.\w+\z"


def stamped_filename_expr(extension: str) -> str:
    """Return a SQL expression for a base filename that preserves ``landed_at`` and ``file_id`` in a file's copy."""
    stem_expr = r"left(regexp_extract(file_path, r'([A-Za-z0-9][\w-]*)\.\w+\z'), 100)"
    return f"concat({stem_expr}, '@', unix_micros(landed_at), '_', file_id, {literal('.' + extension)})"


def _get_file_metadata(file_path: str, info: fs.FileInfo) -> dict:
    return {
        "file_path": file_path,
        "modified_us": (info.mtime_ns or 0) // 1000,
        "size": info.size,
    }


def list_files(spark: SparkSession, directory: PathLike, *suffixes: str) -> DataFrame:
    """Recursively list files as ``file_path``, ``modified_us`` and ``size``, optionally filtered by ``suffixes``."""
    directory = Location.of(directory)

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = directory.resolve()
        for prefix in (
            prefix for batch in batches for prefix in batch["prefix"].to_pylist()
        ):
            entries = filesystem.get_file_info(fs.FileSelector(f"{root}/{prefix}"))
            files_and_dirs = (
                info
                for info in entries
                if info.type in (fs.FileType.File, fs.FileType.Directory)
            )
            yield pa.RecordBatch.from_pylist(
                [
                    _get_file_metadata(prefix + info.base_name, info)
                    for info in files_and_dirs
                ],
                _FILE_LISTING_SCHEMA,
            )

    listings_by_depth = []
    dirs_df = spark.sql("SELECT '' AS prefix")
    while n_dirs := dirs_df.count():
        repartitioned_df = dirs_df.repartition(
            min(n_dirs, spark.sparkContext.defaultParallelism)
        )
        listings_by_depth.append(
            checkpoint_eagerly(
                repartitioned_df.mapInArrow(
                    list_directories, from_arrow_schema(_FILE_LISTING_SCHEMA)
                )
            )
        )
        dirs_df = (
            listings_by_depth[-1]
            .where("size IS NULL")
            .selectExpr("concat(file_path, '/') AS prefix")
        )
    suffix_filter = " OR ".join(
        f"endswith(file_path, {literal(suffix)})" for suffix in suffixes or [""]
    )
    return union_all(listings_by_depth).where(f"size IS NOT NULL AND ({suffix_filter})")


def _read_consistent_snapshot(
    filesystem: fs.FileSystem, root: str, file_path: str
) -> dict | None:
    """Return a file's metadata and matching content, retrying if it changes mid-read, or None if it does not exist."""
    try:
        info = filesystem.get_file_info(f"{root}/{file_path}")
    except (OSError, pa.ArrowInvalid):
        if not Location.is_impossible(f"{root}/{file_path}"):
            raise
        return None
    while info.is_file:
        with filesystem.open_input_file(info.path) as file:
            metadata, content = _get_file_metadata(file_path, info), file.read()
        if (
            _get_file_metadata(file_path, info := filesystem.get_file_info(info.path))
            == metadata
        ):
            return {**metadata, "file_bytes": content}
    return None


def read_files(paths_df: DataFrame, directory: PathLike) -> DataFrame:
    """Return the :func:`list_files` columns and ``file_bytes`` for each ``file_path`` that is a file in ``directory``."""
    directory = Location.of(directory)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, root), rows, n_bytes = directory.resolve(), [], 0
        for file_path in (
            file_path
            for batch in batches
            for file_path in batch["file_path"].to_pylist()
        ):
            if snapshot := _read_consistent_snapshot(filesystem, root, file_path):
                rows.append(snapshot)
                if (
                    n_bytes := n_bytes + FILE_OPEN_COST_BYTES + snapshot["size"]
                ) >= BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, _FILE_CONTENT_SCHEMA)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _FILE_CONTENT_SCHEMA)

    return paths_df.select("file_path").mapInArrow(
        read_partition, from_arrow_schema(_FILE_CONTENT_SCHEMA)
    )


def read_listed_files(listing_df: DataFrame, directory: PathLike) -> DataFrame:
    """Apply :func:`read_files` to a :func:`list_files` result, scaling the partition count with total file size."""
    n_bytes = listing_df.selectExpr(
        f"coalesce(sum(size + {FILE_OPEN_COST_BYTES}), 0)"
    ).first()[0]
    n_partitions = max(
        listing_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_bytes / BYTES_PER_TASK),
    )
    return read_files(listing_df.repartition(n_partitions), directory)


def read_binary_files(
    spark: SparkSession, directory: PathLike, *suffixes: str
) -> DataFrame:
    """Return every file found by :func:`list_files`, with its content in ``file_bytes``."""
    return read_listed_files(list_files(spark, directory, *suffixes), directory)


def with_landing_metadata(files_df: DataFrame) -> DataFrame:
    """Add ``file_id`` and ``landed_at`` to listed or read files.

    Both are parsed from the filename if it is stamped. Otherwise ``landed_at`` is the modification time and
    ``file_id`` is a hash of that time, the path and the size: stable across reads, but different when a new file
    lands at the same path.
    """

    def extract_stamp_expr(group: int) -> str:
        return f"try_cast(nullif(regexp_extract(file_path, {literal(_FILENAME_STAMP_PATTERN)}, {group}), '') AS bigint)"

    return files_df.selectExpr(
        "*",
        f"coalesce({extract_stamp_expr(2)}, xxhash64(file_path, modified_us, size)) AS file_id",
        f"timestamp_micros(coalesce({extract_stamp_expr(1)}, modified_us)) AS landed_at",
    )


def to_landed_files(files_df: DataFrame) -> DataFrame:
    """Decode ``file_bytes`` as UTF-8 and return ``file_id``, ``file_path``, ``landed_at`` and ``file_text``."""
    text_expr = "make_valid_utf8(string(file_bytes)) AS file_text"
    return with_landing_metadata(files_df).selectExpr(
        "file_id", "file_path", "landed_at", text_expr
    )


def read_landed_files(
    spark: SparkSession, directory: PathLike, *suffixes: str
) -> DataFrame:
    return to_landed_files(read_binary_files(spark, directory, *suffixes))


def list_landed_files(
    spark: SparkSession, directory: PathLike, *suffixes: str
) -> DataFrame:
    """Like :func:`read_landed_files`, but return ``uri`` and ``size`` instead of the text, for byte-range reads."""
    uri_expr = f"concat({literal(Location.of(directory).uri + '/')}, file_path) AS uri"
    return with_landing_metadata(list_files(spark, directory, *suffixes)).selectExpr(
        "file_id", "file_path", "landed_at", uri_expr, "size"
    )


def filter_landed_files(
    landed_files_df: DataFrame, directory: str, extension: str
) -> DataFrame:
    """Filter landed files by directory and extension, which excludes incomplete uploads such as '.csv.tmp'."""
    prefix = literal(f"{directory}/")
    suffix = literal(f".{extension}")
    return landed_files_df.where(
        f"startswith(file_path, {prefix}) AND endswith(file_path, {suffix})"
    )
