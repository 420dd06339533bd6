"""Read GeoJSON feature collections as one row per feature."""

import io
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from arborline.functions.json_text import (
    parse_json_strict,
    restore_numbers,
    starts_with_object,
)
from arborline.functions.sql import with_pushdown_barrier
from arborline.operators.keyed import anti_join
from arborline.operators.ordered import OrderedSequences
from arborline.scratch import materialize_as_parquet
from arborline.sources.files import list_files
from arborline.sources.json_stream import iter_array_elements
from arborline.storage import Location, PathLike

# Properties stay a string map because sources use names that differ only in case, which would collide as columns.
_FEATURE_SCHEMA = "struct<properties: map<string, string>, geometry: struct<type: string, coordinates: array<variant>>>"
FEATURES_PER_FILE = 2**31
FEATURES_PER_BATCH = 2000


def _iter_feature_batches(location: Location) -> Iterator[tuple[str | None, ...]]:
    """Yield batches of feature JSON strings. A final ``(None,)`` marks a file that is unreadable or has no features."""
    has_valid_features = False
    if location.uri.endswith(".geojson"):
        filesystem, path = location.resolve()
        with io.TextIOWrapper(
            filesystem.open_input_file(path), "utf-8-sig", "replace"
        ) as stream:
            try:
                for features in itertools.batched(
                    iter_array_elements(stream, "features"), FEATURES_PER_BATCH
                ):
                    has_valid_features = True
                    yield features
            except (ValueError, RecursionError):
                has_valid_features = False
    if not has_valid_features:
        yield (None,)


def read_feature_collections(spark: SparkSession, root: PathLike) -> DataFrame:
    """Return ``feature_no``, ``file_path`` and ``feature_json`` for each feature in '.geojson' files under ``root``.

    Any other file or unreadable collection produces one row with a null ``feature_json`` so that it can be reported.
    A collection is a single JSON value, so one task streams it in bounded memory regardless of its size. The
    features are then rebalanced across partitions.
    """
    root = Location.of(root)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            feature_numbers = itertools.count(
                (file["file_no"] - 1) * FEATURES_PER_FILE + 1
            )
            for features in _iter_feature_batches(root / file["file_path"]):
                yield pa.record_batch(
                    {
                        "feature_no": list(
                            itertools.islice(feature_numbers, len(features))
                        ),
                        "file_path": [file["file_path"]] * len(features),
                        "feature_json": pa.array(features, pa.string()),
                    }
                )

    files_df = (
        OrderedSequences.of(list_files(spark, root), [], ["file_path"])
        .scan(totals={"file_no": "1"})
        .rows
    )
    repartitioned_df = files_df.repartition(spark.sparkContext.defaultParallelism)
    schema = "feature_no bigint, file_path string, feature_json string"
    features_df = materialize_as_parquet(
        repartitioned_df.mapInArrow(extract_features, schema).hint("rebalance")
    )
    unreadable_df = features_df.where("feature_json IS NULL")
    return anti_join(features_df, unreadable_df, ["file_path"]).union(unreadable_df)


def parse_features(features_df: DataFrame, latitude_first: str = "false") -> DataFrame:
    """Add ``readable``, ``geom_type``, ``latitude``, ``longitude`` and ``properties`` to rows with ``feature_json``.

    Coordinates are null unless the geometry is a Point with two numeric values. Axis order is longitude first, unless
    the SQL predicate ``latitude_first`` is true for the row. Access ``properties`` with :func:`property_text_expr` or
    :func:`property_list_expr`.
    """
    coordinate_exprs = [
        f"to_json(get(feature.value.geometry.coordinates, {axis}))" for axis in (0, 1)
    ]
    is_point = "feature.value.geometry.type = 'Point' AND _x RLIKE '^[-0-9]' AND _y RLIKE '^[-0-9]'"
    feature_expr = parse_json_strict("feature_json", _FEATURE_SCHEMA, keep_numbers=True)
    parsed_df = features_df.selectExpr(
        "*", with_pushdown_barrier(feature_expr, "feature")
    )
    return parsed_df.selectExpr(
        "*", f"{coordinate_exprs[0]} AS _x", f"{coordinate_exprs[1]} AS _y"
    ).selectExpr(
        *features_df.columns,
        f"coalesce(feature.valid AND {starts_with_object('feature_json')}, false) AS readable",
        f"{restore_numbers('feature.value.geometry.type')} AS geom_type",
        f"IF({is_point}, try_cast(IF({latitude_first}, _x, _y) AS double), NULL) AS latitude",
        f"IF({is_point}, try_cast(IF({latitude_first}, _y, _x) AS double), NULL) AS longitude",
        "feature.value.properties AS properties",
    )


def property_text_expr(name_expr: str) -> str:
    """Return SQL for the property named by ``name_expr``: strings unquoted, null as null, other values as JSON."""
    return restore_numbers(f"try_element_at(properties, {name_expr})")


def property_list_expr() -> str:
    """Return SQL for all properties as an array of ``(name, value)``, with values as in :func:`property_text_expr`."""
    return f"transform(map_entries(properties), p -> struct(p.key AS name, {restore_numbers('p.value')} AS value))"
