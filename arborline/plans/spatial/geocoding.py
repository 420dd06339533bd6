"""Geocode trees without usable coordinates to a street segment by their address."""

from pyspark.sql import DataFrame, SparkSession

from arborline.functions.sphere import is_known_position
from arborline.functions.sql import literals
from arborline.functions.text import normalise_name
from arborline.operators.keyed import aggregate, join_dimension
from arborline.plans.inventory.trees import get_current_trees
from arborline.plans.spatial.segments import get_street_features
from arborline.schemas import INVENTORY, PLANTING
from arborline.scratch import checkpoint_eagerly
from arborline.sources.tables import load

# Bucket widths in bits. Each house-number range is bucketed by the smallest width that it does not exceed.
BUCKET_BITS = (7, 12, 17, 22, 27, 32)


def build_house_number_ranges(planting: DataFrame) -> DataFrame:
    """Return ``street_name``, ``low`` and ``high`` for each side of each street segment, once per overlapping bucket.

    A range overlaps at most two buckets. Including the bucket in the join key prevents a street name that is common
    across the region from producing a cross product of its addresses and segments.
    """
    sides_expr = "inline(array(struct(left_from AS first, left_to AS last), struct(right_from AS first, right_to AS last)))"
    bits_expr = (
        "CASE "
        + " ".join(f"WHEN high - low < {2**bits}L THEN {bits}" for bits in BUCKET_BITS)
        + " END"
    )
    return (
        get_street_features(planting)
        .selectExpr(
            "segment", f"{normalise_name('full_name')} AS street_name", sides_expr
        )
        .where("first IS NOT NULL AND last IS NOT NULL")
        .selectExpr(
            "segment",
            "street_name",
            "bigint(least(first, last)) AS low",
            "bigint(greatest(first, last)) AS high",
        )
        .distinct()
        .selectExpr("*", f"{bits_expr} AS bits")
        .selectExpr(
            "*",
            "explode(sequence(shiftright(low, bits), shiftright(high, bits))) AS bucket",
        )
    )


def geocode(trees: DataFrame, planting: DataFrame) -> DataFrame:
    """Return each tree's ``house_number``, the number of segments whose range contains it, and the ``segment`` if unique."""
    address_keys = ["street_name", "house_number"]
    house_number_expr = "int(regexp_substr(address, '^[0-9]{1,9}(?![0-9])'))"
    tree_addresses = checkpoint_eagerly(
        trees.selectExpr(
            "tree_id",
            f"{normalise_name('street')} AS street_name",
            f"{house_number_expr} AS house_number",
        )
    )
    range_matches = (
        tree_addresses.select(*address_keys)
        .distinct()
        .selectExpr("*", f"explode(array({literals(BUCKET_BITS)})) AS bits")
        .selectExpr("*", "shiftright(bigint(house_number), bits) AS bucket")
        .join(build_house_number_ranges(planting), ["street_name", "bits", "bucket"])
        .where("house_number BETWEEN low AND high")
    )
    match_counts = aggregate(
        range_matches.select(*address_keys, "segment").distinct(),
        address_keys,
        "count(*) AS n",
        "min(segment) AS lowest",
    )
    return join_dimension(tree_addresses, match_counts, address_keys).selectExpr(
        "tree_id",
        "house_number",
        "coalesce(n, 0) AS n_segments",
        "IF(n = 1, lowest, NULL) AS segment",
    )


def address_geocoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each current tree with missing or invalid coordinates to a street segment by house-number range."""
    trees_without_coordinates = get_current_trees(
        load(spark, data_dir, INVENTORY)
    ).where(f"NOT {is_known_position()}")
    return geocode(trees_without_coordinates, load(spark, data_dir, PLANTING))
