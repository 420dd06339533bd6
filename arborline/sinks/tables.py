"""Versioned Parquet tables and CSV reports."""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from arborline.session import run_concurrently
from arborline.sinks.versions import (
    new_version_name,
    new_version,
    read_pointer,
    write_pointer,
)
from arborline.storage import Location, PathLike

# RFC 4180 quoting; by default Spark would escape with backslashes and trim every cell.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_parts(
    spark: SparkSession,
    folder: Location,
    part_names: Iterable[str],
    schema: StructType | str,
) -> DataFrame:
    """Read the Parquet files in the named subfolders of ``folder``, or return an empty DataFrame if none are given."""
    paths = [(folder / name).uri for name in part_names]
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else spark.createDataFrame([], schema).limit(0)
    )


def read_output(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Read the current version of a table written by :func:`write_table` or :func:`overwrite_partitions`."""
    folder = Location.of(folder)
    state = read_pointer(folder)
    if "folders" not in state:
        raise FileNotFoundError(f"no run has finished writing {folder}")
    return read_parts(
        spark, folder, state["folders"], StructType.fromJson(state["schema"])
    )


def write_table(
    df: DataFrame,
    folder: PathLike,
    partition_by: Sequence[str] = (),
    tag: str | None = None,
) -> DataFrame:
    """Write ``df`` as the current version of a Parquet table, and return that table."""
    folder = Location.of(folder)
    version = new_version_name()
    df.write.parquet((folder / version).uri, partitionBy=list(partition_by))
    write_pointer(
        folder,
        {
            "version": version,
            "folders": [version],
            "tag": tag,
            "schema": df.schema.jsonValue(),
        },
    )
    written_df = read_output(df.sparkSession, folder)
    return written_df.select(*df.columns) if partition_by else written_df


def overwrite_partitions(
    df: DataFrame, folder: PathLike, column: str, values: Collection[str]
) -> DataFrame:
    """Overwrite the partitions whose ``column`` is in ``values`` with ``df``, and return the full table."""
    folder, version = Location.of(folder), new_version_name()
    df.selectExpr("*", f"{column} AS part").write.parquet(
        (folder / version).uri, partitionBy="part"
    )
    retained_partitions = [
        name
        for name in read_pointer(folder).get("folders", [])
        if unquote(name.split("=")[-1]) not in values
    ]
    new_partitions = [
        f"{version}/{name}"
        for name in (folder / version).subfolders()
        if name.startswith("part=")
    ]
    write_pointer(
        folder,
        {
            "folders": retained_partitions + new_partitions,
            "schema": df.schema.jsonValue(),
        },
    )
    return read_output(df.sparkSession, folder)


def write_tables(
    folder: PathLike, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write several tables concurrently, each to a subfolder named after it."""
    folder = Location.of(folder)
    spark = next(iter(tables.values())).sparkSession
    write_actions = [
        lambda name=name, df=df: write_table(df, folder / name)
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *write_actions)))


def read_or_build_table(
    spark: SparkSession, folder: PathLike, tag: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table in ``folder`` if its current version has the same ``tag``; otherwise build and write it."""
    if read_pointer(folder).get("tag") == tag:
        return read_output(spark, folder)
    return write_table(build(), folder, tag=tag)


def write_csv(
    df: DataFrame, folder: PathLike, headers: Mapping[str, str] | None = None
) -> Location:
    """Write CSV files with a header row as a new version and return its folder. ``headers`` renames columns."""
    with new_version(folder) as version:
        df.withColumnsRenamed(dict(headers or {})).write.csv(version.uri, **CSV_OPTIONS)
    return version
