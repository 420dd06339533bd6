"""Read input tables from Parquet or CSV with a header row, and validate their columns."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from arborline.functions import csv_text
from arborline.functions.sql import with_pushdown_barrier, literals, quoted
from arborline.functions.text import cast_csv_cell
from arborline.operators.keyed import aggregate, join_dimension
from arborline.operators.ordered import OrderedSequences
from arborline.schemas import Table
from arborline.scratch import checkpoint_eagerly
from arborline.sinks.tables import read_output
from arborline.sinks.versions import read_pointer
from arborline.sources.csv_ranges import (
    RANGE_BYTES,
    read_first_header,
    plan_ranges,
    read_ranges,
)
from arborline.storage import PathLike

# Columns a reader may add to flag malformed records; both are null for well-formed records.
ERROR_COLUMNS = ("reason", "record_text")
_CORRUPT_RECORD_COLUMN = "_ragged_record"


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or fail fast with ``ValueError`` if any of ``columns`` is missing."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise ValueError(f"{table_name} lacks the columns: {', '.join(missing)}")
    return df


def load(spark: SparkSession, data_dir: PathLike, table: Table) -> DataFrame:
    """Read ``table`` from ``<data_dir>/<name>.parquet`` and check that it has the required columns."""
    return require_columns(
        spark.read.parquet(f"{data_dir}/{table.name}.parquet"),
        table.columns,
        table.name,
    )


def _csv_reader(spark: SparkSession, multi_line: bool) -> DataFrameReader:
    options = {
        "header": True,
        "escape": '"',
        "enforceSchema": False,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    return spark.read.options(multiLine=multi_line, **options)


def read_csv(
    spark: SparkSession,
    path: PathLike,
    multi_line: bool = True,
    infer_types: bool = False,
) -> DataFrame:
    """Read CSV files with a common header, as strings unless ``infer_types``. Mismatched headers raise an error.

    ``multi_line`` allows line breaks in quoted fields but limits parallelism to one task per file. Disable it for
    large exports with single-line records, or use :func:`read_csv_table`, which can split any file.
    """
    return _csv_reader(spark, multi_line).csv(str(path), inferSchema=infer_types)


def with_row_numbers(scan_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` from a file scan and add ``row_no``, ordered by file path and position within the file."""
    block_keys = ["_file", "_block_start"]
    rows_df = checkpoint_eagerly(
        scan_df.selectExpr(
            "_metadata.file_path AS _file",
            "_metadata.file_block_start AS _block_start",
            "monotonically_increasing_id() AS _id",
            *columns,
        )
    )
    block_stats_df = aggregate(
        rows_df, block_keys, "count(*) AS _n", "max(_id) AS _last_id"
    )
    block_offsets_df = (
        OrderedSequences.of(block_stats_df, [], block_keys)
        .scan(totals={"_last_row_no": "_n"})
        .rows
    )
    output_columns = map(quoted, rows_df.drop(*block_keys, "_id").columns)
    return join_dimension(rows_df, block_offsets_df, block_keys).selectExpr(
        "_last_row_no - (_last_id - _id) AS row_no", *output_columns
    )


def _read_cells_by_ranges(
    spark: SparkSession, path: PathLike, range_bytes: int
) -> DataFrame:
    """Read byte ranges in parallel, returning ``_row_no``, the :func:`read_csv` columns and any ragged record's text."""
    files_df = spark.read.load(str(path), "binaryFile").selectExpr(
        "path AS uri", "length AS size"
    )
    ordered_ranges = OrderedSequences.of(
        plan_ranges(files_df, range_bytes).where("n_records > 0"),
        [],
        ["uri", "range_no"],
    )
    running_counts_df = ordered_ranges.scan(
        totals={"n_rows": "n_records - int(first_record_no = 0)"}
    ).rows
    plan_df = checkpoint_eagerly(
        running_counts_df.selectExpr(
            "*", "n_rows - (first_record_no + n_records - 1) AS n_before_file"
        )
    )
    headers = (
        spark.sql("SELECT ? AS header", [read_first_header(plan_df)])
        .selectExpr(csv_text.cells("header"))
        .first()[0]
    )

    header_matches = f"{csv_text.cells('header')} = array({literals(headers)})"
    validated_records_expr = f"IF({header_matches}, records, raise_error(concat(uri, ' has another header than the first file')))"
    records_df = read_ranges(plan_df, ["uri", "n_before_file"]).selectExpr(
        "*", f"posexplode({validated_records_expr}) AS (place, record)"
    )
    column_indices = {name: headers.index(name) for name in headers if name}
    return (
        records_df.where("first_record_no + place > 0")
        .selectExpr("*", with_pushdown_barrier(csv_text.cells("record"), "cells"))
        .selectExpr(
            "n_before_file + first_record_no + place AS _row_no",
            *(
                f"nullif(get(cells, {index}), '') AS {quoted(name)}"
                for name, index in column_indices.items()
            ),
            f"IF(size(cells) = {len(headers)}, NULL, record) AS {_CORRUPT_RECORD_COLUMN}",
        )
    )


def read_csv_table(
    spark: SparkSession,
    path: PathLike,
    table: Table,
    multi_line: bool = True,
    mark_ragged: bool = False,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read CSV files in record order and cast them to ``table``'s schema, matching columns by header or column name.

    Columns missing from the files are omitted, for the job to detect; extra columns are kept as strings.
    ``mark_ragged`` adds ``ERROR_COLUMNS`` to flag records with too few or too many fields. Files are split into ranges
    of ``range_bytes``, which requires an extra pass; without ``multi_line`` they are simply split at line breaks.
    """
    raw_df = (
        _read_cells_by_ranges(spark, path, range_bytes)
        if multi_line
        else read_csv(spark, path, multi_line)
    )
    header_to_column = {
        **{column: column for column in table.types},
        **{header: name for name, header in table.headers.items()},
    }
    select_exprs = [
        (
            f"{cast_csv_cell(quoted(header), table.types[name])} AS {name}"
            if (name := header_to_column.get(header))
            else quoted(header)
        )
        for header in raw_df.drop(
            "_row_no", _CORRUPT_RECORD_COLUMN, *ERROR_COLUMNS * mark_ragged
        ).columns
    ]
    if mark_ragged:
        select_exprs += [
            f"IF({_CORRUPT_RECORD_COLUMN} IS NULL, NULL, 'wrong number of cells') AS reason",
            f"{_CORRUPT_RECORD_COLUMN} AS record_text",
        ]
    if mark_ragged and not multi_line:
        raw_df = _csv_reader(spark, multi_line).csv(
            str(path),
            StructType([*raw_df.schema]).add(_CORRUPT_RECORD_COLUMN, "string"),
        )
    # Spark checks a record's field count only when it reads all columns; checkpointing forces a full read.
    if "row_no" in raw_df.columns:
        return checkpoint_eagerly(raw_df.selectExpr(*select_exprs))
    if multi_line:
        return checkpoint_eagerly(raw_df.selectExpr("_row_no AS row_no", *select_exprs))
    return with_row_numbers(raw_df, select_exprs)


def read_input(
    spark: SparkSession,
    path: PathLike,
    table: Table,
    multi_line: bool = True,
    mark_ragged: bool = False,
) -> DataFrame:
    """Read a job input: CSV with a header if ``path`` (a file or glob) ends in '.csv', else plain or versioned Parquet."""
    if str(path).endswith(".csv"):
        return read_csv_table(spark, path, table, multi_line, mark_ragged)
    return (
        read_output(spark, path)
        if read_pointer(path)
        else spark.read.parquet(str(path))
    )
