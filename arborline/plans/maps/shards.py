"""Shard the map index by geohash, with finer shards in dense areas, so that a browser loads only the visible area."""

from pyspark.sql import DataFrame, SparkSession

from arborline.functions.geohash import (
    PRECISION,
    geohash_prefix,
    geohash_to_string,
    geohash_code,
)
from arborline.functions.json_text import to_json_object
from arborline.operators.keyed import aggregate, join_dimension
from arborline.operators.prefix_join import PrefixIndex, explode_prefixes
from arborline.plans.inventory.trees import get_current_trees
from arborline.plans.release.records import load_catalogue
from arborline.plans.release.site import index_entry_expr
from arborline.schemas import INVENTORY
from arborline.scratch import (
    checkpoint_eagerly,
    new_scratch_folder,
    materialize_as_parquet,
)
from arborline.session import run_concurrently
from arborline.sinks.json_arrays import (
    write_json_arrays,
    write_single_json_array,
    write_path_manifest,
)
from arborline.sinks.versions import STAGING_DIR, new_version
from arborline.sources.tables import load
from arborline.storage import Location, PathLike

TREES_PER_SHARD = 500
UNLOCATED_SHARD = "unlocated"
SHARD_MANIFEST = "shards.json"
PART_MANIFEST = "shard_parts.json"


def with_shards(trees: DataFrame, max_trees: int = TREES_PER_SHARD) -> DataFrame:
    """Add a ``shard`` column: the shortest prefix of the geohash ``code`` shared by at most ``max_trees`` rows.

    The shard is one character longer than the row's longest oversized prefix, and there are few such prefixes.
    Only full-length geohash shards and the shard of unlocated trees can exceed the limit. Scans ``trees`` twice.
    """
    prefixes = explode_prefixes(trees.select("code")).where(f"length < {PRECISION}")
    oversized_prefixes = aggregate(
        prefixes, ["length", "prefix"], "count(*) AS value"
    ).where(f"value > {max_trees}")
    shard_expr = geohash_to_string(
        geohash_prefix("code", "coalesce(found.length, 0) + 1")
    )
    matched = PrefixIndex.build(oversized_prefixes).longest(trees)
    return matched.selectExpr(
        *trees.columns, f"coalesce({shard_expr}, '{UNLOCATED_SHARD}') AS shard"
    )


def write_shards(
    records: DataFrame,
    output: PathLike,
    max_trees: int = TREES_PER_SHARD,
    split_oversized: bool = False,
) -> DataFrame:
    """Write 'shards/<shard>.json' for each shard, plus a manifest, as one new version; return the manifest rows.

    Each file is streamed by a single task. With ``split_oversized``, a shard larger than ``max_trees`` is instead
    written in parallel as JSON arrays of about that size under 'shards/<shard>/', listed in 'shard_parts.json'.
    """
    staging = Location.of(output) / STAGING_DIR
    trees = checkpoint_eagerly(
        records.selectExpr(
            "tree_id", f"{geohash_code()} AS code", index_entry_expr(records)
        )
    )
    sharded = with_shards(trees, max_trees)
    shard_stats = materialize_as_parquet(
        aggregate(
            sharded,
            ["shard"],
            "count(*) AS n_trees",
            "min(tree_id) AS min_tree_id",
            "max(tree_id) AS max_tree_id",
        )
    )
    file_stem_expr = "shard"
    if split_oversized:
        oversized = shard_stats.selectExpr(
            "shard", f"ceil(n_trees / {max_trees}) AS n_parts"
        ).where("n_parts > 1")
        sharded = join_dimension(sharded, materialize_as_parquet(oversized), ["shard"])
        file_stem_expr = (
            "concat_ws('/', shard, CAST(pmod(xxhash64(entry), n_parts) AS string))"
        )
    entries = sharded.selectExpr(
        f"concat('shards/', {file_stem_expr}, '.json') AS path", "entry"
    )
    manifest = shard_stats.selectExpr(f"{to_json_object(shard_stats.schema)} AS entry")
    with new_version(output) as version:
        files, _ = run_concurrently(
            records.sparkSession,
            lambda: write_json_arrays(entries, version, staging, one_per_task=False),
            lambda: write_single_json_array(manifest, version, SHARD_MANIFEST, staging),
        )
        if split_oversized:
            write_path_manifest(
                files.where("path LIKE 'shards/%/%'"), version, PART_MANIFEST, staging
            )
    return shard_stats


def map_adaptive_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the map index of current trees in shards of at most 500 trees and return the shard manifest."""
    records = load_catalogue(spark, data_dir).records(
        get_current_trees(load(spark, data_dir, INVENTORY))
    )
    return write_shards(records, new_scratch_folder(spark, "shards"))
