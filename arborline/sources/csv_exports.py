"""Parse landed CSV files, each with its own header, into typed and validated records.

Each input row has either inline ``file_text``, or the ``uri`` and ``size`` of a file to read in parallel by byte range.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame

from arborline.functions import csv_text
from arborline.functions.sql import with_pushdown_barrier, literals
from arborline.functions.text import cast_csv_cell
from arborline.operators.balance import repartition_file_records
from arborline.schemas import Table
from arborline.sources.csv_ranges import RANGE_BYTES, plan_ranges, read_ranges

FILE_LINEAGE_COLUMNS = ["file_id", "file_path", "landed_at"]


def header_cells_expr(text_expr: str = "file_text") -> str:
    """Return a SQL expression for the header cells of CSV text; null or empty text gives an empty array."""
    return f"coalesce({csv_text.cells(csv_text.first_record(text_expr))}, array())"


def _read_record_blocks(
    files_df: DataFrame, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read arrays of consecutive ``records``, each with its ``first_record_no`` and its file's ``header`` cells."""
    if "file_text" in files_df.columns:
        records_expr = f"coalesce({csv_text.records('file_text')}, array()) AS records"
        return files_df.selectExpr(
            *FILE_LINEAGE_COLUMNS,
            f"{header_cells_expr()} AS header",
            "0L AS first_record_no",
            records_expr,
        )
    blocks_df = read_ranges(plan_ranges(files_df, range_bytes), FILE_LINEAGE_COLUMNS)
    header_expr = f"coalesce({csv_text.cells('header')}, array()) AS header"
    return blocks_df.selectExpr(
        *FILE_LINEAGE_COLUMNS, header_expr, "first_record_no", "records"
    )


def scan_records(files_df: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Return the raw ``cells`` of every CSV record, with its file lineage and ``record_no`` (0 for the header)."""
    records_df = _read_record_blocks(files_df, range_bytes).selectExpr(
        "*", "posexplode(records) AS (place, record)"
    )
    return records_df.selectExpr(
        *FILE_LINEAGE_COLUMNS,
        "first_record_no + place AS record_no",
        f"{csv_text.cells('record')} AS cells",
    )


def _split_into_cells(
    files_df: DataFrame, table: Table, required_columns: Sequence[str]
) -> DataFrame:
    """Split records into ``cells``, adding each file's ``missing`` headers, ``width`` and ``slots`` (column indexes)."""
    headers = table.headers
    missing_headers_expr = f"array_except(array({literals(headers[column] for column in required_columns)}), header)"
    blocks_df = _read_record_blocks(files_df).selectExpr(
        "*",
        with_pushdown_barrier(f"array_join({missing_headers_expr}, ', ')", "missing"),
        "size(header) AS width",
        f"transform(array({literals(headers.values())}), name -> int(array_position(header, name)) - 1) AS slots",
    )
    records_df = (
        blocks_df.where("missing = '' OR first_record_no = 0")
        .selectExpr(
            "*", "posexplode_outer(IF(missing = '', records, NULL)) AS (place, record)"
        )
        .selectExpr(
            *FILE_LINEAGE_COLUMNS,
            "missing",
            "width",
            "slots",
            "int(first_record_no + place) AS record_no",
            "record",
        )
    )
    data_rows_df = records_df.where("record_no IS DISTINCT FROM 0")
    if "file_text" in files_df.columns:
        data_rows_df = repartition_file_records(data_rows_df, files_df)
    return data_rows_df.selectExpr(
        "*", with_pushdown_barrier(csv_text.cells("record"), "cells")
    )


def _with_typed_columns(records_df: DataFrame, table: Table) -> DataFrame:
    # Use one transform per type: a cast per column would generate a method too large for the JVM to compile.
    cells_by_type = defaultdict(list)
    column_exprs = []
    for index, column in enumerate(table.headers):
        sql_type = table.types[column]
        column_exprs.append(f"_{sql_type}s[{len(cells_by_type[sql_type])}] AS {column}")
        cells_by_type[sql_type].append(f"get(cells, slots[{index}])")
    cast_exprs = [
        f"transform(array({', '.join(cells)}), cell -> {cast_csv_cell('cell', sql_type)}) AS _{sql_type}s"
        for sql_type, cells in cells_by_type.items()
    ]
    return records_df.selectExpr("*", *cast_exprs).selectExpr("*", *column_exprs)


def parse_exports(
    files_df: DataFrame,
    table: Table,
    required_columns: Sequence[str],
    key: str = "tree_id",
) -> DataFrame:
    """Return one row per record: file lineage, 1-based ``record_no``, table columns, ``reason`` and ``record_text``.

    The last two are null for valid records. A record is rejected if it has the wrong number of cells or its ``key``
    is not an integer. A file missing the header of any of the ``required_columns`` produces a single rejected row
    with a null ``record_no``. Columns are matched by exact header, in any order; missing optional columns are null.
    """
    reason_expr = f"""CASE
        WHEN missing <> '' THEN concat('missing headers: ', missing)
        WHEN size(cells) <> width THEN format_string('%d cells under %d headers', size(cells), width)
        WHEN {key} IS NULL THEN '{key} is not an integer' END"""
    return (
        _with_typed_columns(_split_into_cells(files_df, table, required_columns), table)
        .selectExpr("*", f"{reason_expr} AS reason")
        .selectExpr(
            *FILE_LINEAGE_COLUMNS,
            "record_no",
            *table.headers,
            "reason",
            "IF(reason IS NULL, NULL, record) AS record_text",
        )
    )


def accepted(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where("reason IS NULL").drop("reason", "record_text")


def refused(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected records for a quarantine table."""
    return parsed_df.where("reason IS NOT NULL").select(
        *FILE_LINEAGE_COLUMNS, "record_no", "reason", "record_text"
    )
