"""Harmonise the cities' inventories into one table with a common schema."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborline.functions.sql import literals
from arborline.functions.text import (
    collapse_whitespace,
    strip_whitespace,
    title_case,
    to_number,
)
from arborline.operators.keyed import aggregate, top_n_per_key, join_dimension
from arborline.plans.cities.features import (
    check_size_labels,
    discover_sources,
    get_readable_features,
    scan_features,
)
from arborline.plans.cities.layouts import (
    CITY_LAYOUTS,
    UNKNOWN_SIZE,
    Layouts,
    city_layout_expr,
)
from arborline.plans.inventory.trees import EMPTY_SITE_NAMES
from arborline.schemas import CITY_FEATURES
from arborline.scratch import checkpoint_eagerly, new_scratch_folder
from arborline.sinks.tables import overwrite_partitions, write_tables
from arborline.sources.geojson import property_text_expr
from arborline.sources.tables import load
from arborline.storage import Location, PathLike

log = logging.getLogger(__name__)

TOP_NAMES = 10
_TEXT_LAYOUT_FIELDS = (
    "tree_id",
    "name_common",
    "name_botanical",
    "house_number",
    "street",
    "value",
    "diameter_inches",
)


def _size_bound_expr(size: str, bound: str) -> str:
    """Build SQL for a size label's bound: unknown for undeclared labels, null if the city does not label this size."""
    label_expr = strip_whitespace(f"try_element_at(properties, layout.{size}.property)")
    bound_expr = f"try_element_at(layout.{size}.declared, {label_expr}).{bound}"
    return f"IF(layout.{size} IS NULL, NULL, coalesce({bound_expr}, {UNKNOWN_SIZE}))"


def harmonise(
    readable_features: DataFrame, layouts: Layouts = CITY_LAYOUTS
) -> DataFrame:
    """Map each feature to one row in the common schema. Columns that its city does not provide are null."""
    full_address_expr = property_text_expr("layout.full_address")
    raw = readable_features.selectExpr(
        "*", f"{city_layout_expr(layouts)} AS layout"
    ).selectExpr(
        "*",
        *(
            f"{property_text_expr(f'layout.{name}')} AS {name}"
            for name in _TEXT_LAYOUT_FIELDS
        ),
        f"coalesce(substring_index({full_address_expr}, layout.town, 1), {full_address_expr}) AS before_town",
    )
    return raw.selectExpr(
        "feature_no",
        "city",
        "tree_id",
        f"{title_case('name_common')} AS name_common",
        f"{title_case('name_botanical')} AS name_botanical",
        f"coalesce(concat(house_number, ' ', {title_case('street')}), {title_case('before_town')}) AS address",
        "latitude",
        "longitude",
        f"{to_number('value')} AS estimated_value",
        f"coalesce({_size_bound_expr('diameter', 'low')}, {to_number('diameter_inches')}) AS diameter_min_in",
        f"double({_size_bound_expr('diameter', 'high')}) AS diameter_max_in",
        f"{_size_bound_expr('height', 'low')} AS height_min_ft",
        f"{_size_bound_expr('height', 'high')} AS height_max_ft",
    )


def harmonise_sources(
    features: DataFrame,
    output: PathLike,
    layouts: Layouts = CITY_LAYOUTS,
    strict: bool = False,
) -> DataFrame:
    """Harmonise the cities in ``layouts`` into the ``trees`` table and return it.

    Only the partitions of cities loaded in this run are overwritten, so one city can be rerun by passing just its layout.
    Also writes ``quarantine``, ``skipped_folders`` and ``failed_size_checks``. With ``strict``, a city with multiple
    GeoJSON files or too many size labels fails the run before ``trees`` is modified.
    """
    output = Location.of(output)
    sources = checkpoint_eagerly(discover_sources(features, layouts, strict))
    readable_features = scan_features(features, output / "quarantine", layouts)
    reports = {
        "skipped_folders": sources.where("selected_path IS NULL"),
        "failed_size_checks": check_size_labels(
            readable_features, layouts, strict
        ).where("NOT passed"),
    }
    write_tables(output, reports)
    # Safe to collect: at most one row per registered city.
    cities = [
        row.folder for row in sources.where("selected_path IS NOT NULL").collect()
    ]
    log.info(
        "loading %s; no single GeoJSON file for %s",
        sorted(cities),
        sorted(set(layouts) - set(cities)),
    )
    return overwrite_partitions(
        harmonise(readable_features, layouts).hint("rebalance", "city"),
        output / "trees",
        "city",
        cities,
    )


def load_harmonised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and harmonise the city inventories in ``data_dir`` without writing any output."""
    return harmonise(get_readable_features(load(spark, data_dir, CITY_FEATURES)))


def get_top_names(harmonised: DataFrame, count: int = TOP_NAMES) -> DataFrame:
    """Return each city's most frequent common names, with their share of trees in the city and in the region."""
    excluded_names = literals(["", *(name.title() for name in EMPTY_SITE_NAMES)])
    name_counts = aggregate(
        harmonised,
        ["city", f"{collapse_whitespace('name_common')} AS name_common"],
        "count(*) AS n_trees",
    )
    tree_counts = checkpoint_eagerly(name_counts).where(
        f"name_common NOT IN ({excluded_names})"
    )
    top_names = top_n_per_key(
        tree_counts, ["city"], ["n_trees DESC", "name_common"], count
    )
    top_names = join_dimension(
        top_names, aggregate(tree_counts, ["city"], "sum(n_trees) AS in_city"), ["city"]
    )
    top_names = join_dimension(
        top_names,
        aggregate(tree_counts, ["name_common"], "sum(n_trees) AS of_name"),
        ["name_common"],
    )
    return top_names.withColumn(
        "in_region", tree_counts.select(F.sum("n_trees")).scalar()
    ).selectExpr(
        "city",
        "rank_no",
        "name_common",
        "n_trees",
        "n_trees / in_city AS city_share",
        "of_name / in_region AS region_share",
    )


def harmonise_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nine municipal inventories to one table with a common schema and return it."""
    return harmonise_sources(
        load(spark, data_dir, CITY_FEATURES), new_scratch_folder(spark, "cities")
    )


def city_top_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common tree species in each city."""
    return get_top_names(load_harmonised(spark, data_dir))
