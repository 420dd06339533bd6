"""Detect exact and near-duplicate images downloaded from different URLs."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from arborline.operators.balance import repartition_scan
from arborline.operators.fingerprints import FINGERPRINT_BITS, fingerprint
from arborline.operators.hamming import cluster_by_hamming_distance
from arborline.operators.keyed import aggregate, keep_first, join_dimension
from arborline.operators.thumbnails import Resizer, decode_png, fit_images, resize_png
from arborline.plans.media.pages import MediaSettings
from arborline.schemas import MEDIA_IMAGES
from arborline.scratch import new_scratch_folder, materialize_as_parquet
from arborline.session import run_concurrently
from arborline.sinks.files import write_files
from arborline.sinks.tables import write_table
from arborline.sinks.versions import STAGING_DIR, new_version
from arborline.sources.tables import load
from arborline.storage import Location, PathLike
from arborline.strict import raise_if_not_empty

MAX_HAMMING_DISTANCE = 10

# Decodes image bytes into a (height, width, channels) array; raises ValueError if the image is unreadable.
Decoder = Callable[[bytes], np.ndarray]


def _compute_fingerprints(images: DataFrame, decoder: Decoder) -> DataFrame:
    """Return ``digest``, ``copy_of`` and ``fingerprint`` for each ``image``, dropping those that fail to decode."""

    def try_fingerprint(image: pa.Scalar) -> str | None:
        try:
            return fingerprint(decoder(image.as_py()))
        except ValueError:
            return None

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = pa.array(map(try_fingerprint, batch["image"]), pa.string())
            yield batch.drop_columns("image").append_column(
                "fingerprint", fingerprints
            ).drop_null()

    schema = "digest string, copy_of string, fingerprint string"
    return images.select("digest", "copy_of", "image").mapInArrow(
        fingerprint_batches, schema
    )


def group_images(
    downloads: DataFrame,
    output: PathLike,
    max_distance: int = MAX_HAMMING_DISTANCE,
    max_side_px: int = MediaSettings.max_side_px,
    decoder: Decoder = decode_png,
    resizer: Resizer = resize_png,
) -> DataFrame:
    """Write and return the ``groups`` table, with one row per ``image_url`` that was fetched and can be decoded.

    Images are linked if their ``fingerprint`` values are within Hamming distance ``max_distance``. Each connected
    component is a group of ``n_images``, identified by its minimum URL, ``group_url``. ``copy_of`` is the minimum URL
    with identical bytes. Each distinct image is fingerprinted and resized once, and saved as ``file_name`` under
    ``thumbnails``.
    """
    output = Location.of(output)
    fetched = downloads.where(
        "http_status = 200 AND image_bytes IS NOT NULL"
    ).selectExpr(
        "image_url", "sha2(image_bytes, 256) AS digest", "image_bytes AS image"
    )
    unique_images = repartition_scan(
        materialize_as_parquet(
            keep_first(fetched, ["digest"], ["image_url"]).withColumnRenamed(
                "image_url", "copy_of"
            )
        )
    )
    file_name_expr = "concat(digest, '.png')"

    def write_thumbnails() -> None:
        resized = fit_images(
            unique_images.select("digest", "image"), max_side_px, resizer
        ).where("content IS NOT NULL")
        with new_version(output / "thumbnails") as version:
            rejected = write_files(
                resized.selectExpr(f"{file_name_expr} AS path", "content"),
                version,
                output / STAGING_DIR,
            )
            raise_if_not_empty(rejected, "thumbnails that cannot be stored")

    def find_groups() -> DataFrame:
        fingerprints = materialize_as_parquet(
            _compute_fingerprints(unique_images, decoder)
        )
        clusters = cluster_by_hamming_distance(
            fingerprints.selectExpr("fingerprint AS code"),
            FINGERPRINT_BITS,
            max_distance,
        )
        clustered = join_dimension(
            fingerprints,
            clusters.withColumnRenamed("code", "fingerprint"),
            ["fingerprint"],
        )
        return materialize_as_parquet(
            join_dimension(fetched.drop("image"), clustered, ["digest"], "inner")
        )

    members, _ = run_concurrently(downloads.sparkSession, find_groups, write_thumbnails)
    group_stats = aggregate(
        members, ["component"], "min(image_url) AS group_url", "count(*) AS n_images"
    )
    groups = join_dimension(members, group_stats, ["component"]).selectExpr(
        "image_url",
        "fingerprint",
        "group_url",
        "n_images",
        "copy_of",
        f"{file_name_expr} AS file_name",
    )
    return write_table(groups, output / "groups")


def image_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each readable image with its near-duplicate group, regardless of resolution, and its first exact copy."""
    return group_images(
        load(spark, data_dir, MEDIA_IMAGES), new_scratch_folder(spark, "image-groups")
    ).drop("file_name")
