"""Test scalar expressions on known values and generated inputs. Malformed text is synthetic."""

import csv
import json
import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arborline.functions import geometry, text
from arborline.functions.geohash import ALPHABET, geohash_to_string, geohash_code
from arborline.functions.projection import STATE_PLANE
from arborline.functions.sql import literal
from arborline.schemas import GEOMETRY_TYPE
from arborline.sources.geojson import parse_features, property_list_expr
from tests import builders

# Keep the example count low: each example is a full list of inputs and runs one Spark job.
few_examples_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate_expression(spark, expression, schema, inputs):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        row[0]
        for row in builders.rows_frame(spark, rows, schema)
        .selectExpr(expression)
        .collect()
    ]


def assert_evaluates_to(spark, expression, cases, schema="v string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, schema, cases))) == cases
    )


def test_literal_escapes_special_characters(spark):
    special_chars = 'it\'s \\ \\n "${env:HOME}" 100% \\_ \n'
    assert spark.range(1).selectExpr(
        literal(special_chars), literal(-1e-7), literal(None)
    ).first() == (special_chars, -1e-7, None)


def test_default_if_empty_replaces_only_null_and_empty_strings(spark):
    assert_evaluates_to(
        spark,
        text.default_if_empty("v", "Unknown"),
        {None: "Unknown", "": "Unknown", " ": " ", "0": "0"},
    )


def test_to_integer_accepts_only_in_range_ascii_integers(spark):
    invalid_cases = dict.fromkeys(
        ["", " 1", "1\n", "1.0", "1e3", "2147483648", "٣", "--1", None]
    )
    assert_evaluates_to(
        spark,
        text.to_integer("v", "int"),
        {"+007": 7, "-2147483648": -(2**31), **invalid_cases},
    )


def test_to_number_is_stricter_than_cast(spark):
    invalid_cases = dict.fromkeys(
        ["NaN", "Infinity", "1d", "1f", "0x1p3", "-1e999", "1,5", "e5", "."]
    )
    assert_evaluates_to(
        spark, text.to_number("v"), {"-1.5E+2": -150.0, "12": 12.0, **invalid_cases}
    )


def test_parse_export_date_returns_null_for_invalid_dates(spark):
    invalid_cases = dict.fromkeys(
        [
            "02/29/2018 02:05:00 PM",
            "27/03/2018 02:05:00 PM",
            "03/27/2018 00:05:00 AM",
            "03/27/18",
        ]
    )
    assert_evaluates_to(
        spark,
        text.parse_export_date("v"),
        {"02/29/2016 12:00:00 AM": date(2016, 2, 29), **invalid_cases},
    )


@few_examples_settings
@given(st.lists(st.text("abzABZéÑ 26'-.\t×"), min_size=50))
def test_title_case_matches_python(spark, names):
    assert evaluate_expression(spark, text.title_case("v"), "v string", names) == [
        name.title() for name in names
    ]


def test_json_properties_preserve_their_original_text(spark):
    raw_values = {
        "a": "12.50",
        "b": "12345678.0",
        "c": "1e3",
        "d": '{"x":0.00010,"y":[1]}',
        "e": "true",
        "A": "-7",
    }
    escaped_string = json.dumps('quote": 1.50, \\')
    properties = ", ".join(
        f'"{name}" : {value}'
        for name, value in {"t": escaped_string, **raw_values}.items()
    )
    json_strings = [
        f'{{"properties": {{{properties}}}}}',
        '{"properties": {"a": NaN}}',
        '{"a": 1,}',
        '{"a": 01.5}',
    ]

    parsed_df = parse_features(
        builders.rows_frame(spark, zip(json_strings), "feature_json string")
    )
    valid_row, *malformed_rows = parsed_df.selectExpr(
        "readable", f"{property_list_expr()} AS members"
    ).collect()

    assert valid_row.readable and dict(valid_row.members) == {
        "t": json.loads(escaped_string),
        **raw_values,
    }
    assert not any(row.readable for row in malformed_rows)


def _reference_geohash(latitude, longitude, precision):
    intervals, bits = [[-180.0, 180.0], [-90.0, 90.0]], ""
    for step in range(5 * precision):
        interval = intervals[step % 2]
        value = (longitude, latitude)[step % 2]
        in_upper_half = value >= sum(interval) / 2
        interval[not in_upper_half] = sum(interval) / 2
        bits += str(int(in_upper_half))
    return "".join(
        ALPHABET[int(bits[start : start + 5], 2)] for start in range(0, len(bits), 5)
    )


@few_examples_settings
@given(
    st.lists(st.tuples(st.floats(-89.9, 89.9), st.floats(-179.9, 179.9)), min_size=30),
    st.integers(1, 12),
)
def test_geohash_matches_bisection_including_cell_boundaries(
    spark, positions, precision
):
    positions = [
        *positions,
        (45.0, -90.0),
        (math.nextafter(45, 0), math.nextafter(-90, -180)),
        (-5e-324, 5e-324),
    ]
    geohash_expr = geohash_to_string(geohash_code(precision=precision))
    geohashes = evaluate_expression(
        spark, geohash_expr, "latitude double, longitude double", positions
    )
    assert geohashes == [
        _reference_geohash(*position, precision) for position in positions
    ]


def test_geohash_of_known_and_invalid_coordinates(spark):
    cases = {
        (57.64911, 10.40744): "u4pruydqq",
        (0.0, 0.0): "s00000000",
        (90.0, 0.0): None,
        (math.nan, 0.0): None,
    }
    assert_evaluates_to(
        spark,
        geohash_to_string(geohash_code()),
        cases,
        "latitude double, longitude double",
    )


def test_inverse_projection_of_origin_and_known_point(spark):
    lon_lat_expr = (
        f"array({STATE_PLANE.longitude('x', 'y')}, {STATE_PLANE.latitude('x', 'y')})"
    )
    points_ft = [
        (6561666.666666666, 1640416.666666667),
        (6412469.677845, 1827145.958538),
    ]
    origin, point = evaluate_expression(
        spark, lon_lat_expr, "x double, y double", points_ft
    )
    assert origin == pytest.approx([-118, 33.5], abs=1e-12)
    assert point == pytest.approx([-118.4923077, 34.0120863], abs=1e-7)


def test_projection_round_trip_preserves_coordinates(spark):
    x = STATE_PLANE.easting()
    y = STATE_PLANE.northing()
    error_expr = f"hypot({STATE_PLANE.latitude(x, y)} - latitude, {STATE_PLANE.longitude(x, y)} - longitude)"
    positions = [
        (float(lat), float(lon))
        for lat in range(-40, 85, 7)
        for lon in range(-170, -30, 13)
    ]
    assert (
        max(
            evaluate_expression(
                spark, error_expr, "latitude double, longitude double", positions
            )
        )
        < 1e-12
    )


def test_holes_subtract_from_area_and_add_to_length(spark):
    rings = builders.geometry(
        builders.make_square_ring(0, 0, 10),
        builders.make_square_ring(2, 2, 3)[::-1],
        origin=(6e6, 2e6),
    )
    measures_expr = f"array({geometry.area('v')}, {geometry.length('v')})"
    assert evaluate_expression(spark, measures_expr, f"v {GEOMETRY_TYPE}", [rings]) == [
        [91.0, 52.0]
    ]
