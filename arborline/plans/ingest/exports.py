"""Ingest landed inventory and heritage CSV files, quarantining data that cannot be parsed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from arborline.functions.sql import literals
from arborline.operators.keyed import anti_join
from arborline.schemas import EXPORT_FILES, HERITAGE, INVENTORY, Table
from arborline.scratch import checkpoint_eagerly, new_scratch_folder
from arborline.session import run_concurrently
from arborline.sinks.merge_table import MergeTable
from arborline.sources.csv_exports import (
    accepted,
    header_cells_expr,
    parse_exports,
    refused,
)
from arborline.sources.files import filter_landed_files
from arborline.sources.tables import load
from arborline.storage import Location, PathLike


@dataclass(frozen=True)
class ExportSpec:
    """The landing ``folder``, target table and required columns for one type of CSV export."""

    folder: str
    table: Table
    required: Sequence[str]

    def files(self, landed_files: DataFrame) -> DataFrame:
        return filter_landed_files(landed_files, self.folder, "csv")

    def parse(self, landed_files: DataFrame) -> DataFrame:
        """Parse this export's files into accepted and rejected records, checkpointed to avoid recomputation."""
        return checkpoint_eagerly(
            parse_exports(self.files(landed_files), self.table, self.required)
        )


# The required columns are those that the release and the audit read.
INVENTORY_EXPORTS = ExportSpec(
    "inventory",
    INVENTORY,
    required=(
        "tree_id",
        "species_id",
        "name_botanical",
        "name_common",
        "height_min",
        "height_max",
        "dbh_min",
        "dbh_max",
        "latitude",
        "longitude",
        "address",
        "street",
        "location_description",
    ),
)
HERITAGE_EXPORTS = ExportSpec("heritage", HERITAGE, required=tuple(HERITAGE.headers))


def check_headers(
    landed_files: DataFrame, spec: ExportSpec = INVENTORY_EXPORTS
) -> DataFrame:
    """Report each export's missing and extra headers, and whether it can be loaded."""
    expected_headers = f"array({literals(spec.table.headers.values())})"
    required_headers = (
        f"array({literals(spec.table.headers[column] for column in spec.required)})"
    )
    file_headers = spec.files(landed_files).selectExpr(
        "file_id", "file_path", f"{header_cells_expr()} AS header"
    )
    return file_headers.selectExpr(
        "file_id",
        "file_path",
        f"sort_array(array_except({expected_headers}, header)) AS missing_headers",
        f"sort_array(array_except(header, {expected_headers})) AS extra_headers",
        f"size(array_except({required_headers}, header)) = 0 AS accepted",
    )


def load_exports(
    landed_files: DataFrame, spec: ExportSpec, output: PathLike
) -> DataFrame:
    """Incrementally load new files into the ``records`` and ``quarantine`` tables and return all loaded records.

    File ids are committed to the ``loaded`` table last. If a run fails before that, the retry reads the files again
    and skips any table that already contains them.
    """
    spark, output = landed_files.sparkSession, Location.of(output)
    records, quarantine, loaded = (
        MergeTable(spark, output / name) for name in ("records", "quarantine", "loaded")
    )

    def exclude_existing_files(table: MergeTable, df: DataFrame) -> DataFrame:
        return anti_join(df, table.read(), ["file_id"]) if table.exists else df

    def append_batch(table: MergeTable, df: DataFrame, batch_id: int) -> None:
        table.merge(
            (
                exclude_existing_files(table, df)
                if table.last_batch > loaded.last_batch
                else df
            ),
            batch_id,
        )

    new_files = exclude_existing_files(loaded, spec.files(landed_files))
    parsed = spec.parse(new_files)
    batch_id = max(records.last_batch, quarantine.last_batch) + 1
    run_concurrently(
        spark,
        lambda: append_batch(records, accepted(parsed), batch_id),
        lambda: append_batch(quarantine, refused(parsed), batch_id),
    )
    loaded.merge(new_files.select("file_id"), batch_id)
    return records.read()


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the header of each landed inventory export, and whether the file is still usable."""
    return check_headers(load(spark, data_dir, EXPORT_FILES))


def inventory_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all usable inventory exports into one typed table."""
    records = load_exports(
        load(spark, data_dir, EXPORT_FILES),
        INVENTORY_EXPORTS,
        new_scratch_folder(spark, "ingest"),
    )
    return records.drop("file_path", "landed_at")


def heritage_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all heritage files into one typed table, preserving their free text."""
    records = load_exports(
        load(spark, data_dir, EXPORT_FILES),
        HERITAGE_EXPORTS,
        new_scratch_folder(spark, "ingest"),
    )
    return records.drop("file_path", "landed_at")
