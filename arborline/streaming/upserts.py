"""Streaming upserts that maintain each tree's latest state, from either updates or landed CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from arborline.operators.keyed import aggregate, anti_join
from arborline.plans.ingest.exports import INVENTORY_EXPORTS
from arborline.schemas import EXPORT_FILES, INVENTORY, UPDATED_COLUMNS, UPDATES, Table
from arborline.scratch import checkpoint_eagerly, new_scratch_folder
from arborline.session import run_concurrently
from arborline.sinks.files import write_files
from arborline.sinks.merge_table import latest_by
from arborline.sinks.versions import STAGING_DIR
from arborline.sources.csv_exports import FILE_LINEAGE_COLUMNS, accepted, refused
from arborline.sources.files import (
    to_landed_files,
    with_landing_metadata,
    list_files,
    read_listed_files,
    stamped_filename_expr,
)
from arborline.sources.tables import load
from arborline.storage import PathLike
from arborline.streaming.job import StreamJob, read_table_stream
from arborline.streaming.replay import (
    DEFAULT_BATCH_COUNT,
    split_by_arrival_time,
    replay_updates,
)
from arborline.strict import raise_if_not_empty

EXPORTED_TREES = Table(
    "trees",
    {
        "tree_id": "bigint",
        **{column: EXPORT_FILES.types[column] for column in FILE_LINEAGE_COLUMNS},
        "record_no": "int",
        **{column: INVENTORY.types[column] for column in INVENTORY.headers},
        "n_records": "bigint",
    },
)


class InventoryUpsert(StreamJob):
    """Upserts each tree's latest update into ``trees`` and routes updates with no ``modified_at`` to ``quarantine``.

    Deletes are retained as tombstones, so an older update that arrives later cannot restore a deleted tree.
    """

    def __init__(self, spark: SparkSession, output: PathLike) -> None:
        super().__init__(spark, output)
        self.trees = self._table(
            "trees", latest_by(["tree_id"], ["modified_at", "update_id"])
        )
        self.quarantine = self._table(
            "quarantine", latest_by(["update_id"], ["received_at"])
        )

    def start(
        self, stream: DataFrame, until_drained: bool = False
    ) -> list[StreamingQuery]:
        return [self._each_batch(stream, "trees", self._upsert, until_drained)]

    def result(self) -> DataFrame:
        return self.trees.read().selectExpr(
            "tree_id", "update_id", "modified_at", "is_deleted", *UPDATED_COLUMNS
        )

    def _upsert(self, updates: DataFrame, batch_id: int) -> None:
        invalid_updates = updates.where("modified_at IS NULL").selectExpr(
            "*", "'no modified_at' AS reason"
        )
        run_concurrently(
            self.spark,
            lambda: self.trees.merge(
                updates.where("modified_at IS NOT NULL"), batch_id
            ),
            lambda: self.quarantine.merge(invalid_updates, batch_id),
        )


def _get_latest_with_count(records: DataFrame) -> DataFrame:
    value_columns = [
        column for column in records.columns if column not in ("tree_id", "n_records")
    ]
    latest_expr = f"max_by(struct({', '.join(value_columns)}), struct(landed_at, file_id, record_no)) AS latest"
    latest_per_tree = aggregate(
        records, ["tree_id"], latest_expr, "sum(n_records) AS n_records"
    )
    return latest_per_tree.selectExpr("tree_id", "latest.*", "n_records")


class ExportIngest(StreamJob):
    """Upserts each tree's full latest record into ``trees`` and routes rejected files and records to ``quarantine``.

    Spark's file source reads each path only once, so it would miss overwritten files. The job therefore appends each
    new file version, identified by path, time and size, to its own ``landings`` table and streams from that table.
    """

    def __init__(self, spark: SparkSession, output: PathLike) -> None:
        super().__init__(spark, output)
        self.trees = self._table("trees", _get_latest_with_count)
        self.quarantine = self._table("quarantine")
        self.landings = self.output / "landings"

    def take_in(self, landing_dir: PathLike) -> DataFrame:
        """Append new and overwritten exports in ``landing_dir`` to ``landings`` and return that table as a stream."""
        self.landings.make_folder()
        ingested_files = self.spark.read.schema(EXPORT_FILES.ddl).parquet(
            self.landings.uri
        )
        listed_files = INVENTORY_EXPORTS.files(
            with_landing_metadata(list_files(self.spark, landing_dir))
        )
        new_files = checkpoint_eagerly(
            anti_join(listed_files, ingested_files, ["file_id"])
        )
        if not new_files.isEmpty():
            to_landed_files(read_listed_files(new_files, landing_dir)).write.parquet(
                self.landings.uri, mode="append"
            )
        return read_table_stream(self.spark, self.landings, EXPORT_FILES)

    def start(
        self, stream: DataFrame, until_drained: bool = False
    ) -> list[StreamingQuery]:
        return [self._each_batch(stream, "trees", self._ingest, until_drained)]

    def result(self) -> DataFrame:
        return (
            self.trees.read()
            if self.trees.exists
            else self.spark.createDataFrame([], EXPORTED_TREES.ddl)
        )

    def _ingest(self, landed_files: DataFrame, batch_id: int) -> None:
        parsed_records = INVENTORY_EXPORTS.parse(landed_files)
        run_concurrently(
            self.spark,
            lambda: self.trees.merge(
                accepted(parsed_records).selectExpr("*", "1L AS n_records"), batch_id
            ),
            lambda: self.quarantine.merge(refused(parsed_records), batch_id),
        )


def replay_exports(
    job: ExportIngest, landed_files: DataFrame, num_batches: int = DEFAULT_BATCH_COUNT
) -> DataFrame:
    """Write a table of inventory exports to a landing directory in batches, running ``job`` after each batch."""
    root = new_scratch_folder(job.spark, "landing")
    landing_dir = root / "inbox"
    staging_dir = root / STAGING_DIR
    landing_dir.make_folder()
    content_expr = "binary(coalesce(file_text, '')) AS content"
    # Encode the original landing time and file ID in the file name, since a newly written file would lose them.
    path_expr = (
        f"concat('{INVENTORY_EXPORTS.folder}/', {stamped_filename_expr('csv')}) AS path"
    )
    for batch_df in split_by_arrival_time(
        INVENTORY_EXPORTS.files(landed_files), "landed_at", num_batches
    ):
        raise_if_not_empty(
            write_files(
                batch_df.selectExpr(path_expr, content_expr), landing_dir, staging_dir
            ),
            "landings that cannot be stored",
        )
        job.drain(job.take_in(landing_dir))
    return job.result()


def stream_inventory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all updates and return the latest state of every edited tree."""
    return replay_updates(
        InventoryUpsert(spark, new_scratch_folder(spark, "upsert")),
        load(spark, data_dir, UPDATES),
    )


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all exports and return each tree's latest exported record and record count."""
    job = ExportIngest(spark, new_scratch_folder(spark, "export-ingest"))
    return replay_exports(job, load(spark, data_dir, EXPORT_FILES)).select(
        "tree_id",
        "landed_at",
        "file_id",
        "record_no",
        "species_id",
        "name_botanical",
        "latitude",
        "longitude",
        "n_records",
    )
