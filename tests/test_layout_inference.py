"""Tests for city layout inference: held-out accuracy, column name independence and harmonising with the results."""

import itertools
import json
from pathlib import Path

import numpy as np
import pytest

from arborline.operators.schema_matching import (
    VIEW_WEIGHTS,
    find_max_weight_matching,
    profile_columns,
    score_against_examples,
)
from arborline.plans.cities.features import get_readable_features
from arborline.plans.cities.harmonise import harmonise
from arborline.plans.cities.inference import (
    city_layout_inference,
    propose_layouts,
    get_layout_roles,
)
from arborline.plans.cities.layouts import CITY_LAYOUTS, CityLayout, read_layouts
from arborline.schemas import CITY_FEATURES, INVENTORY
from arborline.sinks.tables import read_output
from arborline.sinks.versions import get_current_version
from arborline.sources.tables import load
from tests.builders import rows_frame
from tests.comparing import (
    assert_same_rows,
    group_rows_by,
    only,
    rows_of,
    run_reference_sql,
    read_table_rows,
    without,
)


def test_max_weight_matching_equals_brute_force_optimum():
    rng = np.random.default_rng(1)
    for _ in range(100):
        scores = rng.random((6, 4)) * (rng.random((6, 4)) < 0.6)

        matching = find_max_weight_matching(scores)

        assert all(len(set(indices)) == len(matching) for indices in zip(*matching))
        best_score = max(
            scores[rows, range(4)].sum() for rows in itertools.permutations(range(6), 4)
        )
        assert sum(scores[pair] for pair in matching) == pytest.approx(best_score)


def test_column_similarity_is_weighted_sum_of_profile_overlaps(spark):
    cells = [
        ("a", "x", "Red  OAK"),
        ("a", "x", "elm"),
        ("a", "x", ""),
        ("b", "y", "red oak"),
        ("b", "y", "red fig"),
    ]
    cells_df = rows_frame(spark, cells, "source string, column string, value string")
    profiles = profile_columns(cells_df.selectExpr("*", "1 AS n"))

    scores = dict(
        score_against_examples(profiles, profiles.where("source = 'a'"))
        .select("source", "score")
        .collect()
    )

    overlaps = {
        "value": 0.5,
        "word": 0.5,
        "shape": 1,
        "size": 0.5,
        "distinct": 1,
        "serial": 1,
    }
    assert scores == {
        "a": 1,
        "b": pytest.approx(
            sum(VIEW_WEIGHTS[view] * overlap for view, overlap in overlaps.items())
        ),
    }


def test_each_property_gets_at_most_one_role_in_edge_case_files(spark, awkward_dir):
    rows = rows_of(city_layout_inference(spark, awkward_dir))

    profile = run_reference_sql(awkward_dir, "city_property_profile")
    assert_same_rows(
        without(rows, "role", "score"), only(profile, "file_path", "property")
    )
    assert all(
        0 < row["score"] <= 1 if row["role"] else row["score"] == 0 for row in rows
    )
    assert all(
        len(group) == 1
        for (_, role), group in group_rows_by(rows, "file_path", "role").items()
        if role
    )


def test_inventory_alone_distinguishes_appraisals_from_other_numeric_columns(
    spark, tiny_dir, tmp_path
):
    rng, features = np.random.default_rng(2), []
    for feature_no in range(400):
        path = ("appraised/trees.geojson", "plain/trees.geojson")[feature_no % 2]
        properties = {
            "zip": 90_400 + feature_no % 7,
            "x": -118.4 - feature_no / 1e4,
            "inches": int(rng.integers(1, 30)),
        }
        if not feature_no % 2:
            properties["worth"] = round(rng.lognormal(8, 1))
        feature_json = json.dumps({"properties": properties})
        features.append(
            {"feature_no": feature_no, "file_path": path, "feature_json": feature_json}
        )

    roles = propose_layouts(
        rows_frame(spark, features, CITY_FEATURES.ddl),
        load(spark, tiny_dir, INVENTORY),
        tmp_path,
    )

    assert sorted(roles.where("role IS NOT NULL").drop("score").collect()) == [
        ("appraised/trees.geojson", "inches", "diameter"),
        ("appraised/trees.geojson", "worth", "value"),
        ("plain/trees.geojson", "inches", "diameter"),
    ]


def test_infers_held_out_layouts_with_obfuscated_property_names(
    spark, small_dir, tmp_path
):
    def obfuscate_feature(row):
        """Return the feature under an unregistered folder, with its layout's property names reversed."""
        feature_json = row["feature_json"]
        for name in get_layout_roles(CITY_LAYOUTS[row["file_path"].split("/")[0]]):
            feature_json = feature_json and feature_json.replace(
                f'"{name}":', f'"{name[::-1]}":'
            )
        return row | {
            "file_path": f"new-{row['file_path']}",
            "feature_json": feature_json,
        }

    held_out_cities = ("agoura-hills", "arcadia", "los-angeles-county")
    source_rows = read_table_rows(small_dir, CITY_FEATURES.name)
    features = [
        obfuscate_feature(row) if row["file_path"].startswith(held_out_cities) else row
        for row in source_rows
    ]
    features = rows_frame(spark, features, CITY_FEATURES.ddl)
    # A city's declared layout is excluded from its own inference, so a missing mapping is reported as a difference.
    layouts = {**CITY_LAYOUTS, "los-angeles-city": CityLayout()}

    roles = rows_of(
        propose_layouts(features, load(spark, small_dir, INVENTORY), tmp_path, layouts)
    )

    differences = (
        read_output(spark, tmp_path / "differences")
        .select("property", "role", "declared_role")
        .collect()
    )
    assert differences == [("species", "common_name", None)]
    unregistered_rows = group_rows_by(roles, "file_path")[
        "port-velmora/streets.geojson"
    ]
    assert {
        row["property"]: row["role"] for row in unregistered_rows if row["role"]
    } == {
        "OBJECTID": "id",
        "CommonName": "common_name",
        "Latin": "botanical_name",
        "No": "number",
        "Road": "street",
        "DBH": "diameter",
        "height": "height",
    }

    proposed = read_layouts(
        *Path(get_current_version(tmp_path / "layouts").path).glob(
            "new-*/*.layout.json"
        )
    )
    assert sorted(proposed) == [f"new-{city}" for city in held_out_cities]
    expected = [
        row
        for row in run_reference_sql(small_dir, "harmonise_cities")
        if row["city"] in held_out_cities
    ]
    harmonised = {
        row["feature_no"]: row
        for row in rows_of(
            harmonise(get_readable_features(features, proposed), proposed)
        )
    }
    assert len(harmonised) == len(expected)
    for row in without(expected, "city"):
        # The proposed layout also declares and decodes size labels that the hand-written one leaves unknown (-1).
        assert all(
            value in (-1, harmonised[row["feature_no"]][name])
            for name, value in row.items()
        )
