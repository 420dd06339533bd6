"""Static site files served to the map: a compact index of all trees, one document per tree, and the images."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from arborline.functions.json_text import to_json_object
from arborline.operators.balance import repartition_scan
from arborline.operators.keyed import keep_last, union_all
from arborline.plans.release.records import RECORD_FIELDS, load_catalogue
from arborline.plans.spatial.schedules import (
    SCHEDULE_FIELDS,
    DocumentSchedules,
    load_layers,
)
from arborline.schemas import INVENTORY
from arborline.scratch import new_scratch_folder, materialize_as_parquet
from arborline.session import run_concurrently
from arborline.sinks.files import write_files
from arborline.sinks.json_arrays import (
    build_gzipped_array_files,
    with_part_paths,
    write_json_arrays,
    write_path_manifest,
)
from arborline.sinks.tables import read_output, write_table
from arborline.sinks.versions import STAGING_DIR, new_version
from arborline.sources.json_arrays import read_json_arrays
from arborline.sources.tables import load
from arborline.storage import Location, PathLike

DATA_FOLDER = "data"
INDEX_FOLDER = "map"
DOCUMENT_FOLDER = "trees"
IMAGE_FOLDER = "img"
# Manifest of the index part files. This is the only path a browser needs to know in advance.
INDEX_MANIFEST_PATH = f"{DATA_FOLDER}/map_parts.json"
ENTRIES_PER_PART = 50_000
BUNDLE_FOLDER = "tree_bundles"
# Holds the number of bundles. Only present on sites with bundled documents.
BUNDLE_COUNT_PATH = f"{DATA_FOLDER}/tree_bundles.json"
DOCUMENTS_PER_BUNDLE = 256

# Fields the overview map needs to draw and colour a tree.
MAP_FIELDS = {
    "tree_id": "bigint",
    "name_botanical": "string",
    "name_common": "string",
    "family_name_botanical": "string",
    "family_name_common": "string",
    "nativity": "string",
    "iucn_status": "string",
    "latitude": "double",
    "longitude": "double",
    "heritage": "boolean",
}
MAP_SCHEMA = ", ".join(f"{name} {sql_type}" for name, sql_type in MAP_FIELDS.items())
PUBLISHED_FIELDS = (*RECORD_FIELDS, *SCHEDULE_FIELDS, "images")
DOCUMENT_PATH_EXPR = f"concat('{DOCUMENT_FOLDER}/', tree_id, '.json')"


def index_entry_expr(records: DataFrame) -> str:
    """Return a SQL expression that serialises a record's map fields to JSON as the ``entry`` column."""
    return f"{to_json_object(field for field in records.schema if field.name in MAP_FIELDS)} AS entry"


def keep_last_per_tree(
    df: DataFrame, order_by: Sequence[str] = ("row_no",)
) -> DataFrame:
    """Deduplicate by ``tree_id``, keeping the last row by ``order_by`` for the tree's document.

    Ties among the spatial stage's rows for one record go to the median layer's plan, then to the highest zone.
    """
    if "plan_layer" in df.columns:
        order_by = [*order_by, "plan_layer = 'median'", "pruning_zone"]
    return keep_last(df, ["tree_id"], order_by)


def documents(records: DataFrame) -> DataFrame:
    """Add ``file_path`` and a JSON ``document`` of the published fields. Expects one record per tree."""
    document_expr = to_json_object(
        records.schema[name] for name in PUBLISHED_FIELDS if name in records.columns
    )
    return records.selectExpr(
        "*", f"{DOCUMENT_PATH_EXPR} AS file_path", f"{document_expr} AS document"
    )


def build_document_files(tree_documents: DataFrame) -> DataFrame:
    return tree_documents.selectExpr(
        f"concat('{DATA_FOLDER}/', file_path) AS path", "binary(document) AS content"
    )


def bundle_path_expr(n_bundles: int) -> str:
    """Return a SQL expression for a ``tree_id``'s bundle path. Hashing keeps bundles even for any id distribution."""
    bundle_no_expr = (
        f"bigint(conv(left(sha2(string(tree_id), 256), 8), 16, 10)) % {n_bundles}"
    )
    return f"concat('{DATA_FOLDER}/{BUNDLE_FOLDER}/', {bundle_no_expr}, '.json.gz')"


def build_bundle_files(tree_documents: DataFrame, n_records: int) -> list[DataFrame]:
    """Bundle the documents built from ``n_records`` records into small gzipped JSON arrays, plus a bundle count file.

    A standalone file occupies a whole disk block, several times a document's size. Bundling leaves the document text
    unchanged, and a browser can still fetch it by tree id in one request.
    """
    n_bundles = n_records // DOCUMENTS_PER_BUNDLE + 1
    count_json_expr = f"binary(to_json(named_struct('n_bundles', {n_bundles})))"
    return [
        build_gzipped_array_files(
            tree_documents.selectExpr(
                f"{bundle_path_expr(n_bundles)} AS path", "document AS entry"
            )
        ),
        tree_documents.sparkSession.sql(
            f"SELECT '{BUNDLE_COUNT_PATH}' AS path, {count_json_expr} AS content"
        ),
    ]


def build_image_files(images: DataFrame) -> DataFrame:
    return images.selectExpr(f"concat('{IMAGE_FOLDER}/', file_name) AS path", "content")


def write_site(
    output: PathLike, entries: DataFrame | None, files: Sequence[DataFrame] = ()
) -> Location:
    """Write an index of ``entries`` and the ``files`` DataFrames as one new site version, and return its folder.

    Files whose names the storage rejects are recorded in a table; see :func:`read_rejected_files`.
    """
    output = Location.of(output)
    staging = output / STAGING_DIR

    def write_index(version: Location) -> None:
        (version / DATA_FOLDER / INDEX_FOLDER).make_folder()
        parts = with_part_paths(
            entries, f"{DATA_FOLDER}/{INDEX_FOLDER}", ENTRIES_PER_PART
        )
        write_path_manifest(
            write_json_arrays(parts, version, staging),
            version,
            INDEX_MANIFEST_PATH,
            staging,
        )

    def write_documents(version: Location) -> None:
        rejected = run_concurrently(
            SparkSession.active(),
            *(partial(write_files, df, version, staging) for df in files),
        )
        write_table(union_all(rejected).hint("rebalance"), output / "refused")

    with new_version(output) as version:
        steps = [write_index] * (entries is not None) + [write_documents] * bool(files)
        run_concurrently(
            SparkSession.active(), *(partial(step, version) for step in steps)
        )
    return version


def read_rejected_files(spark: SparkSession, output: PathLike) -> DataFrame:
    """Return the ``path`` and ``reason`` of each file rejected when the site was last written to ``output``."""
    return read_output(spark, Location.of(output) / "refused")


def read_map_index(spark: SparkSession, site: Location) -> DataFrame:
    return read_json_arrays(spark, site / DATA_FOLDER / INDEX_FOLDER, MAP_SCHEMA)


def map_index_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the map index as JSON arrays, then read it back and return it."""
    records = load_catalogue(spark, data_dir).records(
        repartition_scan(load(spark, data_dir, INVENTORY))
    )
    return read_map_index(
        spark,
        write_site(
            new_scratch_folder(spark, "site"),
            records.selectExpr(index_entry_expr(records)),
        ),
    )


def tree_detail_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each tree's full record, including schedules, to its own JSON file, and return one row per file."""
    schedules = DocumentSchedules(load_layers(spark, data_dir))
    trees = keep_last_per_tree(
        schedules.attach(repartition_scan(load(spark, data_dir, INVENTORY)))
    )
    records = load_catalogue(spark, data_dir).records(
        trees, keep=["row_no", *SCHEDULE_FIELDS]
    )
    # Materialise the records rather than their JSON: they are far smaller, and serialisation is deterministic.
    tree_documents = documents(materialize_as_parquet(records)).select(
        "tree_id", "file_path", "row_no", *SCHEDULE_FIELDS, "document"
    )
    write_site(
        new_scratch_folder(spark, "site"), None, [build_document_files(tree_documents)]
    )
    return tree_documents
