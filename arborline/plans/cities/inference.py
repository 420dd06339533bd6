"""Infer a municipal file's layout from its values, so that a new city does not need a hand-written one."""

from pyspark.sql import DataFrame, SparkSession

from arborline.functions.sql import literal, literals
from arborline.functions.text import is_number, is_safe_path, strip_whitespace
from arborline.operators.balance import repartition_scan
from arborline.operators.keyed import aggregate, semi_join, join_dimension
from arborline.operators.schema_matching import (
    assign_roles,
    profile_columns,
    score_against_examples,
)
from arborline.plans.cities.features import discover_sources
from arborline.plans.cities.layouts import (
    CITY_LAYOUTS,
    SIZE_LABEL_PATTERN,
    CityLayout,
    Layouts,
)
from arborline.plans.inventory.mitigation import (
    PERCENT_BY_GROUP,
    TRUNK_INCHES_EXPR,
    appraisal_expr,
)
from arborline.schemas import CITY_FEATURES, INVENTORY
from arborline.scratch import new_scratch_folder, materialize_as_parquet
from arborline.session import run_concurrently
from arborline.sinks.files import write_files
from arborline.sinks.tables import write_table
from arborline.sinks.versions import STAGING_DIR, new_version
from arborline.sources.geojson import parse_features, property_list_expr
from arborline.sources.tables import load
from arborline.storage import Location, PathLike

ROLES = (
    "id",
    "common_name",
    "botanical_name",
    "number",
    "street",
    "address",
    "diameter",
    "height",
    "value",
)
MIN_SCORE = 0.4
# A property's score is scaled down proportionally if its fill rate within the file is below this threshold.
MIN_FILL_RATE = 0.5
# Any two numeric columns are similar in most views, so a postcode or coordinate would match any unassigned role. To
# prevent this, a score is also scaled down proportionally if a defining view's overlap is below this threshold.
MIN_VIEW_OVERLAP = 0.5
DEFINING_VIEWS = {
    "id": ("shape", "distinct"),
    "number": ("shape", "size"),
    "diameter": ("size",),
    "height": ("size",),
    "value": ("size",),
}
# Minimum share of a property's values that a size label needs in order to be declared in a proposed layout.
MIN_LABEL_SHARE = 0.002
# A token that appears in at least this share of addresses is treated as part of the town name.
TOWN_SHARE = 0.8

# The inventory has no appraisals, so synthesise them from trunk size with evenly distributed species ratings.
_SYNTHETIC_RATING_EXPR = (
    f"array({literals(PERCENT_BY_GROUP)})[int(pmod(tree_id, {len(PERCENT_BY_GROUP)}))]"
)
# Labelled examples derived from our own inventory, in the formats that other cities might use.
_INVENTORY_EXAMPLES = {
    "tree_id": "id",
    "name_common": "common_name",
    "name_botanical": "botanical_name",
    "address": "number",
    "street": "street",
    "concat(address, ' ', street)": "address",
    "concat(dbh_min, coalesce(concat('-', dbh_max), '+'))": "diameter",
    "(double(dbh_min) + dbh_max) / 2": "diameter",
    "(bigint(dbh_min) + dbh_max) DIV 2": "diameter",
    "concat(height_min, coalesce(concat('-', height_max), '+'))": "height",
    f"round({appraisal_expr(TRUNK_INCHES_EXPR, _SYNTHETIC_RATING_EXPR)}, 2)": "value",
    f"try_cast({appraisal_expr(TRUNK_INCHES_EXPR, _SYNTHETIC_RATING_EXPR)} AS bigint)": "value",
}
# For schema matching, each file is a source (null for the inventory) and each property is a column.
_PROFILE_COLUMN_MAPPING = {"file_path": "source", "property": "column"}
_PROFILE_KEYS = list(_PROFILE_COLUMN_MAPPING.values())


def get_layout_roles(layout: CityLayout) -> dict[str, str]:
    """Map each property that a layout uses to its role."""
    diameter, height = (
        size and size.property for size in (layout.diameter, layout.height)
    )
    properties = (
        layout.tree_id,
        layout.name_common,
        layout.name_botanical,
        layout.house_number,
        layout.street,
        layout.full_address,
        diameter or layout.diameter_inches,
        height,
        layout.value,
    )
    return {name: role for name, role in zip(properties, ROLES, strict=True) if name}


def count_property_values(features: DataFrame) -> DataFrame:
    """Count each ``value`` per file and property, in total (``n``) and as a feature's first property (``n_first``)."""
    readable_features = parse_features(repartition_scan(features)).where("readable")
    properties = readable_features.selectExpr(
        "file_path", f"posexplode({property_list_expr()}) AS (place, member)"
    )
    group_keys = ["file_path", "member.name AS property", "member.value AS value"]
    return aggregate(
        properties, group_keys, "count(*) AS n", "count_if(place = 0) AS n_first"
    )


def get_declared_roles(features: DataFrame, layouts: Layouts) -> DataFrame:
    """Return ``file_path``, ``property`` and ``role`` for the registered cities' files, with nulls for an empty layout."""
    city_map_entries = ", ".join(
        f"{literal(city)}, map({literals(text for pair in get_layout_roles(layout).items() for text in pair)})"
        for city, layout in layouts.items()
    )
    roles_expr = f"try_element_at(CAST(map({city_map_entries}) AS map<string, map<string, string>>), folder)"
    selected_files = discover_sources(features, layouts).where(
        "selected_path IS NOT NULL"
    )
    return selected_files.selectExpr(
        "selected_path AS file_path", f"explode_outer({roles_expr}) AS (property, role)"
    )


def infer_roles(
    value_counts: DataFrame, declared_roles: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Infer a ``role`` and ``score`` for every ``file_path`` and ``property`` in the materialized ``value_counts``.

    Unmatched properties get a null role and a score of 0. A file is never compared with examples from its own folder,
    so for a registered city this is a held-out test.
    """
    example_map_entries = ", ".join(
        f"{literal(expr)}, string({expr})" for expr in _INVENTORY_EXAMPLES
    )
    inventory_values = inventory.selectExpr(
        "string(NULL) AS source",
        f"explode(map({example_map_entries})) AS (column, value)",
        "1L AS n",
    )
    column_values = value_counts.withColumnsRenamed(_PROFILE_COLUMN_MAPPING)
    labels = declared_roles.withColumnsRenamed(_PROFILE_COLUMN_MAPPING)
    profiles, inventory_profiles = run_concurrently(
        value_counts.sparkSession,
        lambda: materialize_as_parquet(profile_columns(column_values)),
        lambda: profile_columns(inventory_values),
    )

    overlaps = score_against_examples(
        profiles, semi_join(profiles, labels, _PROFILE_KEYS).union(inventory_profiles)
    )
    folder_exprs = [
        f"substring_index({source}, '/', 1)" for source in ("source", "example_source")
    ]
    example_keys = ["example_source", "example_column"]
    cross_folder_overlaps = join_dimension(
        overlaps.where(f"({' = '.join(folder_exprs)}) IS NOT TRUE"),
        labels.toDF(*example_keys, "role"),
        example_keys,
    )
    inventory_roles_expr = f"map({literals(text for pair in _INVENTORY_EXAMPLES.items() for text in pair)})"
    role_expr = f"coalesce(role, {inventory_roles_expr}[example_column]) AS role"
    role_overlaps = cross_folder_overlaps.selectExpr(
        *_PROFILE_KEYS, role_expr, "score", "overlap"
    )
    penalty_factors = ", ".join(
        f"IF(role = '{name}', overlap.`{view}` / {literal(MIN_VIEW_OVERLAP)}, 1)"
        for name, views in DEFINING_VIEWS.items()
        for view in views
    )
    similarities = aggregate(
        role_overlaps,
        [*_PROFILE_KEYS, "role"],
        f"max(score * least(1, {penalty_factors})) AS likeness",
    )

    properties = materialize_as_parquet(
        aggregate(
            column_values,
            _PROFILE_KEYS,
            "sum(IF(value <> '', n, 0)) AS n_filled",
            "sum(n_first) AS n_first",
        )
    )
    fill_counts = join_dimension(
        properties,
        aggregate(properties, ["source"], "sum(n_first) AS n_features"),
        ["source"],
    )
    score_expr = f"likeness * least(1, n_filled / n_features / {literal(MIN_FILL_RATE)}) AS score"
    scores = join_dimension(similarities, fill_counts, _PROFILE_KEYS).selectExpr(
        *_PROFILE_KEYS, "role", score_expr
    )
    assignments = assign_roles(
        scores.where(f"score >= {literal(MIN_SCORE)}"), len(ROLES)
    )
    return join_dimension(properties, assignments, _PROFILE_KEYS).selectExpr(
        "source AS file_path",
        "column AS property",
        "role",
        "coalesce(score, 0) AS score",
    )


def find_role_mismatches(roles: DataFrame, declared_roles: DataFrame) -> DataFrame:
    """Return the :func:`infer_roles` rows for registered cities' files whose role differs from the ``declared_role``."""
    registered_city_roles = semi_join(roles, declared_roles, ["file_path"])
    joined = join_dimension(
        registered_city_roles,
        declared_roles.withColumnRenamed("role", "declared_role"),
        list(_PROFILE_COLUMN_MAPPING),
    )
    return joined.where("NOT role <=> declared_role")


def _infer_role_details(roles: DataFrame, value_counts: DataFrame) -> DataFrame:
    """Infer ``is_numeric``, the ``declared`` labels and the ``town`` for each file's size and address roles."""
    role_keys = ["file_path", "role"]
    values = value_counts.selectExpr(
        *_PROFILE_COLUMN_MAPPING, "n", f"{strip_whitespace('value')} AS value"
    ).where("value <> ''")
    values = join_dimension(
        values,
        roles.where("role IN ('diameter', 'height', 'address')"),
        list(_PROFILE_COLUMN_MAPPING),
        "inner",
    )
    is_numeric = f"2 * sum(IF({is_number('value')}, n, 0)) > sum(n) AS is_numeric"
    tokens_expr = (
        "IF(role = 'address', array_distinct(split(value, ' +')), array(value))"
    )
    token_counts = aggregate(
        values.selectExpr(
            *role_keys, "n", f"posexplode({tokens_expr}) AS (place, piece)"
        ),
        [*role_keys, "piece"],
        "sum(n) AS n_piece",
        "sum(n * place) / sum(n) AS mean_place",
    )
    label_pattern = literal(rf"^(?:{SIZE_LABEL_PATTERN})\z")
    is_frequent_label = (
        f"piece RLIKE {label_pattern} AND n_piece >= {literal(MIN_LABEL_SHARE)} * total"
    )
    return aggregate(
        join_dimension(
            token_counts,
            aggregate(values, role_keys, "sum(n) AS total", is_numeric),
            role_keys,
        ),
        [*role_keys, "is_numeric"],
        # The collected list is bounded: at most 1 / MIN_LABEL_SHARE labels.
        f"sort_array(collect_list(piece) FILTER (WHERE {is_frequent_label})) AS declared",
        f"min(IF(n_piece >= {literal(TOWN_SHARE)} * total, struct(mean_place, piece), NULL)).piece AS town",
    )


def build_layout_json(roles: DataFrame, value_counts: DataFrame) -> DataFrame:
    """For each ``file_path`` with an assigned role, build its folder's ``layout`` as JSON for ``read_layouts``."""
    assigned_roles = roles.where("role IS NOT NULL AND file_path IS NOT NULL")
    roles_by_file = aggregate(
        join_dimension(
            assigned_roles,
            _infer_role_details(assigned_roles, value_counts),
            ["file_path", "role"],
        ),
        ["file_path"],
        *(
            f"max(IF(role = '{role}', struct(property, declared, town, is_numeric), NULL)) AS {role}"
            for role in ROLES
        ),
    )
    layout_expr = """struct(
        common_name.property AS name_common, botanical_name.property AS name_botanical, id.property AS tree_id,
        number.property AS house_number, street.property AS street, address.property AS full_address, address.town,
        IF(NOT diameter.is_numeric, struct(diameter.property, diameter.declared), NULL) AS diameter,
        IF(diameter.is_numeric, diameter.property, NULL) AS diameter_inches,
        IF(height IS NULL, NULL, struct(height.property, height.declared)) AS height, value.property AS value)"""
    json_expr = f"to_json(map(substring_index(file_path, '/', 1), {layout_expr}), map('pretty', 'true'))"
    return roles_by_file.selectExpr("file_path", f"{json_expr} AS layout")


def propose_layouts(
    features: DataFrame,
    inventory: DataFrame,
    output: PathLike,
    layouts: Layouts = CITY_LAYOUTS,
) -> DataFrame:
    """Propose a layout for every file, using the inventory and the cities in ``layouts`` as labelled examples.

    Writes the ``roles`` and ``differences`` tables, and one file per proposal under ``layouts``. Returns ``roles``.
    """
    spark, output = features.sparkSession, Location.of(output)
    value_counts, declared_roles = run_concurrently(
        spark,
        lambda: materialize_as_parquet(count_property_values(features)),
        lambda: materialize_as_parquet(get_declared_roles(features, layouts)),
    )
    roles = write_table(
        infer_roles(value_counts, declared_roles, inventory), output / "roles"
    )

    def write_layouts() -> None:
        path_expr = f"concat(IF({is_safe_path('file_path')}, file_path, sha2(file_path, 256)), '.layout.json') AS path"
        with new_version(output / "layouts") as version:
            files = build_layout_json(roles, value_counts).selectExpr(
                path_expr, "binary(layout) AS content"
            )
            write_table(
                write_files(files, version, output / STAGING_DIR), output / "refused"
            )

    run_concurrently(
        spark,
        write_layouts,
        lambda: write_table(
            find_role_mismatches(roles, declared_roles), output / "differences"
        ),
    )
    return roles


def city_layout_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which properties of each municipal file hold the ID, names, address, sizes and value."""
    features = load(spark, data_dir, CITY_FEATURES)
    inventory = load(spark, data_dir, INVENTORY)
    return propose_layouts(features, inventory, new_scratch_folder(spark, "layouts"))
