"""Standalone release stages that exchange tree records with each other, or with other programs, as JSON arrays.

The records have no fixed schema. Each stage passes unknown fields through unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from arborline.functions import json_text
from arborline.functions.sql import literals
from arborline.operators.keyed import aggregate, join_dimension
from arborline.plans.media.images import (
    MediaService,
    SpeciesMedia,
    gather_media,
    media_failures,
    recorded_service,
    with_images,
)
from arborline.plans.release.records import Catalogue, releasable
from arborline.plans.release.site import (
    DOCUMENT_PATH_EXPR,
    MAP_FIELDS,
    build_document_files,
    build_image_files,
    write_site,
)
from arborline.plans.spatial.schedules import (
    SCHEDULE_FIELDS,
    Layers,
    ReleaseSchedules,
    load_layers,
)
from arborline.schemas import EXPORT_FILES, RECORD_FILES
from arborline.scratch import checkpoint_eagerly, new_scratch_folder
from arborline.session import run_concurrently, temporary_defaults
from arborline.sinks.files import write_files
from arborline.sinks.json_arrays import with_part_paths, write_json_arrays
from arborline.sinks.tables import write_table
from arborline.sinks.versions import STAGING_DIR, new_version
from arborline.sources.files import filter_landed_files
from arborline.sources.json_arrays import ALLOW_DUPLICATE_KEYS_CONF, parse_json_arrays
from arborline.sources.tables import load
from arborline.storage import Location, PathLike

STAGE_FOLDER = "stage"
RECORDS_PER_FILE = 5000
_VARIANT_READERS = {
    "bigint": json_text.variant_integer,
    "double": json_text.variant_number,
    "boolean": json_text.variant_boolean,
    "string": json_text.variant_string,
}


def _typed_field_expr(name: str, sql_type: str) -> str:
    """Return SQL that casts a JSON field to ``sql_type``. Numeric strings are accepted; other mismatches give null."""
    return (
        _VARIANT_READERS[sql_type](f"try_element_at(fields, '{name}')") + f" AS {name}"
    )


def read_records(
    files: DataFrame, output: PathLike, column_types: dict[str, str]
) -> DataFrame:
    """Parse the JSON objects in ``files``, extracting ``column_types``. Unreadable files go to ``<output>/quarantine``."""
    with temporary_defaults(files.sparkSession, ALLOW_DUPLICATE_KEYS_CONF):
        field_exprs = (
            _typed_field_expr(name, sql_type) for name, sql_type in column_types.items()
        )
        parsed = checkpoint_eagerly(
            parse_json_arrays(files).selectExpr("*", *field_exprs)
        )
    unreadable = parsed.where("reason IS NOT NULL").select(
        "file_id", "file_path", "landed_at", "reason"
    )
    write_table(unreadable, Location.of(output) / "quarantine")
    return parsed.where("reason IS NULL").drop("reason", "file_path")


def _write_stage_records(
    entries: DataFrame, output: PathLike, media: SpeciesMedia | None = None
) -> Location:
    """Write JSON objects as a new version of ``<output>/records``, in arrays small enough to be read one per task."""
    output = Location.of(output)
    with new_version(output / "records") as version:
        version.make_folder()
        write_json_arrays(
            with_part_paths(entries, STAGE_FOLDER, RECORDS_PER_FILE),
            version,
            output / STAGING_DIR,
        )
        if media:
            rejected = write_files(
                build_image_files(media.files), version, output / STAGING_DIR
            )
            write_table(
                media_failures(media.lists, rejected), output / "media_failures"
            )
    return version


def _append_json_fields(records: DataFrame, new_columns: Sequence[str]) -> DataFrame:
    """Serialise each record as a JSON ``entry`` with its original fields, adding or overwriting ``new_columns``."""
    original_json_expr = f"to_json(map_filter(fields, (name, value) -> name NOT IN ({literals(new_columns)})))"
    new_json_expr = json_text.to_json_object(
        field for field in records.schema if field.name in new_columns
    )
    return records.selectExpr(
        f"{original_json_expr} AS own", f"{new_json_expr} AS gained"
    ).selectExpr(
        "IF(own = '{}', gained, concat(left(own, length(own) - 1), ',', substr(gained, 2))) AS entry"
    )


def make_records(
    inventory: DataFrame, catalogue: Catalogue, output: PathLike
) -> Location:
    """Run the first stage: write a record per inventory row, and return the folder for the next stage to read."""
    records = catalogue.records(
        releasable(inventory, Location.of(output) / "quarantine"), keep=()
    )
    return _write_stage_records(
        records.selectExpr(f"{json_text.to_json_object(records.schema)} AS entry"),
        output,
    )


def add_schedules(files: DataFrame, layers: Layers, output: PathLike) -> DataFrame:
    """Run the spatial stage: add the five schedule fields to each record, duplicating records as the release does."""
    column_types = {
        "tree_id": "bigint",
        "latitude": "double",
        "longitude": "double",
        "location_description": "string",
    }
    records, schedules = run_concurrently(
        files.sparkSession,
        lambda: read_records(files, output, column_types),
        lambda: ReleaseSchedules(layers),
    )
    enriched = checkpoint_eagerly(schedules.attach(records, ["file_id", "record_no"]))
    _write_stage_records(_append_json_fields(enriched, SCHEDULE_FIELDS), output)
    return enriched.select(
        "file_id", "record_no", "tree_id", "latitude", "longitude", *SCHEDULE_FIELDS
    )


def add_images(files: DataFrame, service: MediaService, output: PathLike) -> DataFrame:
    """Run the media stage: add ``images`` to each record by ``eol_id``, and write the resized files alongside."""
    output = Location.of(output)
    records = read_records(files, output, {"tree_id": "bigint", "eol_id": "bigint"})
    media = gather_media(records, service, output / "fetched")
    enriched = with_images(records, media.lists)
    _write_stage_records(_append_json_fields(enriched, ["images"]), output, media)
    return enriched.select("file_id", "record_no", "tree_id", "eol_id", "images")


def split_records(files: DataFrame, output: PathLike) -> DataFrame:
    """Run the final stage: write ``<output>/site``, with an index entry per record and a document per tree.

    An entry omits map fields that are missing from its record but keeps explicit nulls. A tree's document is
    its latest record by arrival order, with all of its fields.
    """
    records = read_records(files, output, MAP_FIELDS)
    arrival_expr = "struct(landed_at, file_id, record_no)"
    last_arrivals = aggregate(
        records.where("tree_id IS NOT NULL"),
        ["tree_id"],
        f"max({arrival_expr}) AS last_arrival",
    )
    flagged = checkpoint_eagerly(
        join_dimension(records, last_arrivals, ["tree_id"]).selectExpr(
            "*", f"{arrival_expr} <=> last_arrival AS is_document"
        )
    )
    map_fields_expr = (
        f"map_filter(fields, (name, value) -> name IN ({literals(MAP_FIELDS)}))"
    )
    entries = flagged.selectExpr(f"to_json({map_fields_expr}) AS entry")
    latest_records = flagged.where("is_document")
    tree_documents = latest_records.selectExpr(
        f"{DOCUMENT_PATH_EXPR} AS file_path", "to_json(fields) AS document"
    )
    write_site(
        Location.of(output) / "site", entries, [build_document_files(tree_documents)]
    )
    absent_fields_expr = f"array_except(array({literals(sorted(MAP_FIELDS))}), map_keys(fields)) AS absent_fields"
    return flagged.selectExpr(
        "file_id", "record_no", *MAP_FIELDS, absent_fields_expr, "is_document"
    )


def _load_stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_landed_files(
        load(spark, data_dir, EXPORT_FILES), STAGE_FOLDER, "json"
    )


def spatial_stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the records in the landed JSON arrays with segment, schedules and zone, and write them out."""
    output = new_scratch_folder(spark, "spatial-stage")
    return add_schedules(
        _load_stage_files(spark, data_dir), load_layers(spark, data_dir), output
    )


def media_stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the records in the media stage's input JSON arrays with species images, and write them out."""
    files = filter_landed_files(load(spark, data_dir, RECORD_FILES), "records", "json")
    return add_images(
        files,
        recorded_service(spark, data_dir),
        new_scratch_folder(spark, "media-stage"),
    )


def split_stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the records in the landed JSON arrays into a map index and tree documents."""
    return split_records(
        _load_stage_files(spark, data_dir), new_scratch_folder(spark, "split-stage")
    )
