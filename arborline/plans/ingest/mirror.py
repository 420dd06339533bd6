"""Sync the landing folder to a mirror, using checksums to detect changes."""

from pyspark.sql import DataFrame, SparkSession

from arborline.functions.text import is_safe_path
from arborline.operators.keyed import join_dimension
from arborline.operators.ordered import OrderedSequences
from arborline.schemas import EXPORT_FILES
from arborline.scratch import new_scratch_folder, materialize_as_parquet
from arborline.sinks.sync import SyncTarget
from arborline.sources.tables import load
from arborline.storage import PathLike


def classify_landings(landed_files: DataFrame) -> DataFrame:
    """Return each landed file's checksum, its change type (``action``) and whether it is the version to mirror."""
    checksums = landed_files.selectExpr(
        "file_id",
        "file_path",
        "landed_at",
        "sha2(file_bytes, 256) AS checksum",
        "bigint(length(file_bytes)) AS size_bytes",
    )
    versions_by_path = OrderedSequences.of(
        checksums, ["file_path"], ["landed_at", "file_id"]
    )
    with_lag_lead = versions_by_path.scan(
        previous={"before": "checksum"}, following={"next_id": "file_id"}
    ).rows
    action = f"""CASE
        WHEN NOT {is_safe_path('file_path')} THEN 'rejected'
        WHEN before IS NULL THEN 'new'
        WHEN before = checksum THEN 'unchanged'
        ELSE 'changed' END"""
    in_mirror = f"next_id IS NULL AND {is_safe_path('file_path')}"
    return with_lag_lead.selectExpr(
        "file_id",
        "file_path",
        "checksum",
        "size_bytes",
        f"{action} AS action",
        f"{in_mirror} AS in_mirror",
    )


def mirror_landings(landed_files: DataFrame, mirror_dir: PathLike) -> DataFrame:
    """Sync the latest ``file_bytes`` of each path to ``mirror_dir/files`` and return the classified files.

    Superseded versions are never copied. Paths that the storage backend rejects have ``in_mirror`` set to false and
    are reported in ``mirror_dir/refused``.
    """
    classified = materialize_as_parquet(classify_landings(landed_files))
    target = SyncTarget(landed_files.sparkSession, mirror_dir)
    latest = landed_files.join(
        classified.where("in_mirror").select("file_id"), "file_id", "left_semi"
    )
    target.sync(latest.selectExpr("file_path AS path", "file_bytes AS content"))
    with_rejections = join_dimension(
        classified,
        target.refused().withColumnRenamed("path", "file_path"),
        ["file_path"],
    )
    return with_rejections.selectExpr(
        *classified.drop("in_mirror").columns,
        "in_mirror AND reason IS NULL AS in_mirror",
    )


def export_checksum_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror all landed files into an empty folder, classifying each as new, changed, unchanged or rejected."""
    landed_files = load(spark, data_dir, EXPORT_FILES).selectExpr(
        "*", "binary(coalesce(file_text, '')) AS file_bytes"
    )
    return mirror_landings(landed_files, new_scratch_folder(spark, "mirror"))
