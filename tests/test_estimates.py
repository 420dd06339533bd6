"""Test queries with no single correct result by checking their invariants and their quality on held-out data."""

import itertools
import math
import statistics
from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pytest

from arborline.plans.cities.harmonise import load_harmonised
from arborline.plans.inventory.extracts import field_check_sample, write_field_sample
from arborline.plans.inventory.mitigation import price_fellings
from arborline.plans.inventory.trees import EMPTY_SITE_NAMES, standing_trees
from arborline.plans.maintenance.crews import crew_area_clusters, write_crew_routes
from arborline.plans.models.height import predict_heights, train_height_model
from arborline.plans.models.names import botanical_name_inference
from arborline.plans.models.recommender import recommend_species
from arborline.plans.models.value import train_value_model
from arborline.plans.spatial.schedules import load_layers
from arborline.plans.spatial.snapping import approx_segment_distance_quantiles
from arborline.plans.spatial.zones import approx_zone_overlaps
from arborline.plans.species.composition import approx_species_richness
from arborline.schemas import INVENTORY, PLANTING, RATINGS, UPDATES
from arborline.sinks.reports import read_report
from arborline.sinks.tables import read_output
from arborline.sinks.versions import get_current_version
from arborline.sources.tables import load, read_csv
from tests import brute_force
from tests.builders import make_table_df
from tests.comparing import (
    assert_same_rows,
    group_rows_by,
    only,
    rows_of,
    run_reference_sql,
    read_table_rows,
)


def test_approx_richness_is_close_to_exact_distinct_counts(spark, awkward_dir):
    geohashes = {
        row["row_no"]: row["geohash"]
        for row in run_reference_sql(awkward_dir, "tree_geohash_index")
    }
    geohashed_rows = [
        row
        for row in read_table_rows(awkward_dir, "tree_inventory")
        if geohashes[row["row_no"]]
    ]
    trees_by_cell = group_rows_by(
        (
            {**row, "cell": geohashes[row["row_no"]][:n]}
            for row in geohashed_rows
            for n in range(3, 7)
        ),
        "cell",
    )

    estimates = rows_of(approx_species_richness(spark, awkward_dir))

    assert sorted(row["cell"] for row in estimates) == sorted(trees_by_cell)
    for estimate in estimates:
        trees = trees_by_cell[estimate["cell"]]
        species = {tree["name_botanical"] for tree in trees} - {
            None,
            "",
            *EMPTY_SITE_NAMES,
        }
        streets = {tree["street"] for tree in trees} - {None, ""}
        assert (estimate["n_rows"], estimate["cell_length"]) == (
            len(trees),
            len(estimate["cell"]),
        )
        assert estimate["approx_species"] == pytest.approx(len(species), rel=0.03)
        assert estimate["approx_streets"] == pytest.approx(len(streets), rel=0.03)


def test_distance_percentile_rank_error_is_within_half_a_percent(spark, awkward_dir):
    snapped_by_layer = group_rows_by(
        (
            row
            for row in run_reference_sql(awkward_dir, "nearest_segment")
            if row["segment"]
        ),
        "layer",
    )

    estimates = rows_of(approx_segment_distance_quantiles(spark, awkward_dir))

    assert len(estimates) == 6 * len(snapped_by_layer)
    for estimate in estimates:
        distances = sorted(
            row["distance_ft"] for row in snapped_by_layer[estimate["layer"]]
        )
        min_rank = max(
            math.floor((estimate["percentile"] - 0.5) * len(distances) / 100), 1
        )
        max_rank = min(
            math.ceil((estimate["percentile"] + 0.5) * len(distances) / 100) + 1,
            len(distances),
        )
        assert estimate["n_rows"] == len(distances)
        assert (
            distances[min_rank - 1] - 1e-6
            <= estimate["distance_ft"]
            <= distances[max_rank - 1] + 1e-6
        )


def _estimate_intersection_area(*zones):
    """Estimate the area of the zones' intersection by sampling points on a fine grid."""
    vertices = [
        np.array([[v["x"], v["y"]] for ring in zone["geom_rings"] for v in ring])
        for zone in zones
    ]
    bbox_min = np.max([v.min(axis=0) for v in vertices], axis=0)
    bbox_max = np.min([v.max(axis=0) for v in vertices], axis=0)
    if (bbox_min >= bbox_max).any():
        return 0.0
    x = bbox_min[0] + (bbox_max[0] - bbox_min[0]) * (np.arange(601) + 0.5) / 601
    y = (bbox_min[1] + (bbox_max[1] - bbox_min[1]) * (np.arange(600) + 0.5) / 600)[
        :, None
    ]
    in_all_zones = True
    for zone in zones:
        in_zone = np.zeros((600, 601), bool)
        for a, b in (
            edge for ring in zone["geom_rings"] for edge in itertools.pairwise(ring)
        ):
            crossed_rows = ((a["y"] > y) != (b["y"] > y))[:, 0]
            in_zone[crossed_rows] ^= x < a["x"] + (y[crossed_rows] - a["y"]) * (
                b["x"] - a["x"]
            ) / (b["y"] - a["y"] or 1)
        in_all_zones &= in_zone
    return in_all_zones.mean() * np.prod(bbox_max - bbox_min)


def test_zone_overlaps_match_grid_sampling_estimate(spark, awkward_dir):
    zones = sorted(
        run_reference_sql(awkward_dir, "sound_zones"),
        key=lambda zone: zone["feature_no"],
    )
    zones = [
        {**zone, "area": area}
        for zone in zones
        if (area := _estimate_intersection_area(zone))
    ]

    overlaps = {
        row[:2]: row[2:] for row in approx_zone_overlaps(spark, awkward_dir).collect()
    }

    assert len(overlaps) > 20
    for a, b in itertools.combinations(zones, 2):
        overlap_ratio = _estimate_intersection_area(a, b) / min(a["area"], b["area"])
        row = overlaps.pop((a["feature_no"], b["feature_no"]), None)
        if row or overlap_ratio >= 0.03:
            assert overlap_ratio >= 0.01
            assert row == (
                a["zone_id"],
                b["zone_id"],
                pytest.approx(overlap_ratio, abs=0.005),
            )
    assert not overlaps


def test_field_sample_meets_district_quotas_regardless_of_partitioning(
    spark, awkward_dir, tmp_path
):
    trees_by_district = group_rows_by(
        run_reference_sql(awkward_dir, "standing_trees"), "district"
    )

    sample = rows_of(field_check_sample(spark, awkward_dir))
    resampled_df = write_field_sample(
        load(spark, awkward_dir, INVENTORY).repartition(5), tmp_path
    )

    quotas = {
        district: math.ceil(len(trees) / 50)
        for district, trees in trees_by_district.items()
    }
    assert Counter(row["district"] for row in sample) == quotas
    assert sum(row["weight"] for row in sample) == pytest.approx(
        sum(map(len, trees_by_district.values()))
    )
    assert all(
        row["tree_id"]
        in {tree["tree_id"] for tree in trees_by_district[row["district"]]}
        for row in sample
    )
    assert_same_rows(only(rows_of(resampled_df), *sample[0]), sample)
    written_df = read_csv(spark, get_current_version(tmp_path))
    assert written_df.count() == len(sample) and {
        "address",
        "street",
        "latitude",
        "longitude",
    } <= set(written_df.columns)


def test_height_model_beats_majority_class_baseline_and_can_be_reloaded(
    spark, small_dir, tmp_path
):
    rows = rows_of(
        train_height_model(standing_trees(load(spark, small_dir, INVENTORY)), tmp_path)
    )

    labelled = [row for row in rows if row["height_group"]]
    accuracy = statistics.mean(
        row["predicted_group"] == row["height_group"] for row in labelled
    )
    baseline = Counter(row["height_group"] for row in labelled).most_common(1)[0][
        1
    ] / len(labelled)
    assert len(rows) == len(run_reference_sql(small_dir, "standing_trees"))
    assert {row["predicted_group"] for row in rows} <= {1, 2, 3, 4, 5}
    assert accuracy >= baseline + 0.15
    assert read_report(tmp_path) == pytest.approx(
        {
            "labelled_trees": len(labelled),
            "held_out_accuracy": accuracy,
            "most_frequent_group_accuracy": baseline,
        }
    )
    new_trees_df = make_table_df(
        spark,
        INVENTORY,
        *({"tree_id": n, "dbh_group": group} for n, group in enumerate([1, None, 6])),
    )
    small_dbh_pred, null_dbh_pred, large_dbh_pred = (
        row.predicted_group
        for row in sorted(predict_heights(new_trees_df, tmp_path).collect())
    )
    assert small_dbh_pred < null_dbh_pred < large_dbh_pred


def test_value_model_beats_median_baseline(spark, small_dir, tmp_path):
    rows = rows_of(train_value_model(load_harmonised(spark, small_dir), tmp_path))

    labelled = [row for row in rows if (row["estimated_value"] or 0) > 0]
    median = statistics.median(row["estimated_value"] for row in labelled)
    mae = statistics.mean(
        abs(row["predicted_value"] - row["estimated_value"]) for row in labelled
    )
    baseline_mae = statistics.mean(
        abs(median - row["estimated_value"]) for row in labelled
    )
    assert all(0 <= row["predicted_value"] < math.inf for row in rows)
    assert mae <= 0.65 * baseline_mae
    assert read_report(tmp_path) == pytest.approx(
        {
            "labelled_trees": len(labelled),
            "held_out_mean_error": mae,
            "median_value_mean_error": baseline_mae,
        }
    )


def test_botanical_names_are_inferred_from_common_name_only(spark, small_dir):
    rows = rows_of(botanical_name_inference(spark, small_dir))

    labelled = [row for row in rows if row["name_botanical"] is not None]
    hits = [
        (row["predicted_botanical"] or "").lower() == row["name_botanical"].lower()
        for row in labelled
    ]
    assert statistics.mean(hits) >= 0.88
    assert all(
        (
            0 < row["confidence"] <= 1
            if row["predicted_botanical"]
            else row["confidence"] == 0
        )
        for row in rows
    )
    predictions = {
        (" ".join(row["name_common"].lower().split()), row["predicted_botanical"])
        for row in rows
    }
    assert len(predictions) == len(dict(predictions))


def test_recommender_beats_top_three_popularity_baseline(spark, small_dir, tmp_path):
    rows = rows_of(
        recommend_species(
            load(spark, small_dir, INVENTORY),
            load(spark, small_dir, PLANTING),
            tmp_path,
        )
    )

    label_counts = Counter(
        row["planned_species"] for row in rows if row["planned_species"]
    )
    hit_rate = (
        sum(row["planned_species"] in row["suggestions"] for row in rows)
        / label_counts.total()
    )
    baseline = (
        sum(count for _, count in label_counts.most_common(3)) / label_counts.total()
    )
    assert all(
        len(label_counts.keys() & row["suggestions"]) == len(row["suggestions"]) == 3
        for row in rows
    )
    assert hit_rate > baseline + 0.1
    assert read_report(tmp_path) == pytest.approx(
        {
            "labelled_segments": label_counts.total(),
            "held_out_hit_rate": hit_rate,
            "most_frequent_labels_hit_rate": baseline,
        }
    )


def test_recommender_does_not_leak_a_segments_own_label_when_labels_are_sparse(
    spark, tiny_dir, tmp_path
):
    segment_counts = Counter(
        row["segment"]
        for row in run_reference_sql(tiny_dir, "tree_schedule_single")
        if row["layer"] == "street"
    )
    first, second, third = [
        segment for segment, _ in segment_counts.most_common(4) if segment
    ][:3]
    label_expr = f"CASE segment WHEN '{first}' THEN 'Alder' WHEN '{second}' THEN 'Birch' WHEN '{third}' THEN 'Cedar' END"
    planting_df = (
        load(spark, tiny_dir, PLANTING)
        .drop("replace_species")
        .selectExpr("*", f"{label_expr} AS replace_species")
    )

    rows = rows_of(
        recommend_species(
            load(spark, tiny_dir, INVENTORY),
            planting_df.where("layer = 'street'"),
            tmp_path,
        )
    )

    assert all(
        set(row["suggestions"])
        == {"Alder", "Birch", "Cedar"} - {row["planned_species"]}
        for row in rows
    )


def test_crew_area_clusters_are_compact_and_converged(spark, tiny_dir):
    standing_row_nos = {
        row["row_no"] for row in run_reference_sql(tiny_dir, "standing_trees")
    }
    zoned_rows = [
        row
        for row in run_reference_sql(tiny_dir, "tree_zone_join")
        if row["pruning_zone"] is not None
    ]

    trees_pdf = crew_area_clusters(spark, tiny_dir).toArrow().to_pandas()

    points = trees_pdf.x_ft + 1j * trees_pdf.y_ft
    centroids = trees_pdf.centre_x_ft + 1j * trees_pdf.centre_y_ft
    cost = (abs(points - centroids) ** 2).sum()
    assert sorted(trees_pdf.tree_id) == sorted(
        {row["tree_id"] for row in zoned_rows if row["row_no"] in standing_row_nos}
    )
    assert set(trees_pdf.area_no) == set(range(1, 21))
    assert np.allclose(
        abs(points - centroids),
        abs(points.to_numpy()[:, None] - centroids.unique()).min(axis=1),
    )
    assert (
        abs(points - points.groupby(trees_pdf.area_no).transform("mean")) ** 2
    ).sum() >= 0.99 * cost
    assert cost <= 0.1 * (abs(points - points.mean()) ** 2).sum()


def test_routes_visit_each_distinct_due_feature_once_and_beat_id_order_distance(
    spark, small_dir, tmp_path
):
    streets = sorted(
        brute_force.load_streets(small_dir), key=lambda street: -street["feature_no"]
    )
    features_by_segment = group_rows_by(
        {
            (street["segment"], repr(street["geom_lines"])): street
            for street in streets
        }.values(),
        "segment",
    )
    endpoints = {street["feature_no"]: street["ends"] for street in streets}
    due_segments = {
        (row["fiscal_year"], row["segment"])
        for row in run_reference_sql(small_dir, "pruning_listings")
    }
    due_features = [
        (year, street["feature_no"])
        for year, segment in due_segments
        for street in features_by_segment[segment]
    ]

    stops = sorted(
        rows_of(write_crew_routes(load_layers(spark, small_dir), tmp_path)),
        key=lambda stop: stop["stop_no"],
    )

    assert sorted(
        (stop["fiscal_year"], stop["feature_no"]) for stop in stops
    ) == sorted(due_features)
    unrouted = rows_of(read_output(spark, tmp_path / "unrouted"))
    assert (
        group_rows_by(stops + unrouted, "fiscal_year", "segment").keys() == due_segments
    )
    baseline_drive_ft = 0
    for route in group_rows_by(
        stops, "fiscal_year", "pruning_zone", "route_no"
    ).values():
        assert [stop["stop_no"] for stop in route] == list(range(1, len(route) + 1))
        assert route[-1]["route_ft"] == pytest.approx(
            sum(stop["drive_ft"] + stop["segment_ft"] for stop in route)
        )
        for prev_stop, stop in itertools.pairwise(route):
            distances = itertools.starmap(
                math.dist,
                itertools.product(
                    endpoints[prev_stop["feature_no"]], endpoints[stop["feature_no"]]
                ),
            )
            assert stop["drive_ft"] >= min(distances) - 1e-6
        sorted_ids = sorted(stop["feature_no"] for stop in route)
        baseline_drive_ft += sum(
            math.dist(endpoints[a][1], endpoints[b][0])
            for a, b in itertools.pairwise(sorted_ids)
        )
    assert sum(stop["drive_ft"] for stop in stops) < 0.8 * baseline_drive_ft


def test_felling_is_priced_from_the_tree_state_before_removal(spark):
    def make_update(tree_id, day, name, **overrides):
        modified_at = datetime(2020, 1, day, tzinfo=UTC)
        return {
            "tree_id": tree_id,
            "modified_at": modified_at,
            "is_deleted": False,
            "name_botanical": name,
            **overrides,
        }

    inventory_df = make_table_df(
        spark,
        INVENTORY,
        {"tree_id": 1, "name_botanical": "Oak", "dbh_min": 8, "dbh_max": 12},
        {"tree_id": 2, "name_botanical": "Oak"},
        {"tree_id": 3, "name_botanical": "Weed", "dbh_min": 30},
        {"tree_id": 4, "name_botanical": "Stump"},
        {"tree_id": 6, "name_botanical": "Weed", "dbh_min": 30, "dbh_max": -1},
    )
    updates_df = make_table_df(
        spark,
        UPDATES,
        *(
            make_update(1, day, name)
            for day, name in enumerate(["Stump", "Vacant site", "New", "Stump"], 1)
        ),
        make_update(2, 1, "Stump"),
        make_update(3, 1, None, is_deleted=True),
        make_update(3, 2, "Vacant site"),
        make_update(4, 1, "Vacant site"),
        make_update(5, 1, "Stump"),
        make_update(6, 1, "Stump"),
    )
    ratings = [("Oak", 5), ("Oak", 1), ("oak", 2), ("New", 3), ("New", 6), ("Weed", 5)]
    ratings_df = make_table_df(
        spark,
        RATINGS,
        *({"botanical_name": name, "rating_group": group} for name, group in ratings),
    )

    priced_df = price_fellings(
        inventory_df, updates_df, ratings_df, price_per_square_inch=100 / math.pi
    )

    assert sorted(priced_df.drop("tree_id", "felled_at").collect()) == [
        (1, "Oak", 10, 90, pytest.approx(2250)),
        (4, "New", None, None, None),
        (5, "Oak", None, 90, None),
        (10, "Weed", 30, 10, pytest.approx(2250)),
    ]
