"""Tests for the side outputs that jobs write and the parameters that affect them."""

import json
from collections import Counter

from arborline.plans.cities.harmonise import load_harmonised
from arborline.plans.cities.regional import build_regional_records, write_regional_index
from arborline.plans.inventory.validation import validate_inventory
from arborline.plans.maps.tiles import map_tile_pyramid
from arborline.plans.spatial.schedules import tree_pruning_year
from arborline.plans.spatial.segments import build_vertex_table
from arborline.plans.spatial.zones import reproject_zones
from arborline.schemas import INVENTORY, PLANTING, SPECIES, ZONES
from arborline.sinks.tables import read_output
from arborline.sinks.versions import get_current_version
from arborline.sources.tables import load
from tests.builders import read_directory
from tests.comparing import (
    assert_same_rows,
    group_rows_by,
    run_reference_sql,
    read_table_rows,
)


def test_validation_writes_clean_rows_and_fault_counts(spark, awkward_dir, tmp_path):
    faults_by_row = {
        row["row_no"]: row["faults"]
        for row in run_reference_sql(awkward_dir, "inventory_validation")
    }

    validate_inventory(load(spark, awkward_dir, INVENTORY), tmp_path)

    clean_rows = [
        row
        for row in read_table_rows(awkward_dir, "tree_inventory")
        if row["row_no"] not in faults_by_row
    ]
    assert_same_rows(read_output(spark, tmp_path / "clean"), clean_rows)
    fault_counts = Counter(
        fault for faults in faults_by_row.values() for fault in faults
    )
    assert dict(read_output(spark, tmp_path / "fault_counts").collect()) == fault_counts


def test_invalid_features_are_quarantined_with_a_reason(spark, awkward_dir, tmp_path):
    reproject_zones(load(spark, awkward_dir, ZONES), tmp_path)
    build_vertex_table(load(spark, awkward_dir, PLANTING), tmp_path / "lines")

    for folder, table, valid_query in (
        ("set_aside", ZONES, "sound_zones"),
        ("lines", PLANTING, "line_features"),
    ):
        reasons = dict(read_output(spark, tmp_path / folder).collect())
        feature_nos = [
            *reasons,
            *(row["feature_no"] for row in run_reference_sql(awkward_dir, valid_query)),
        ]
        assert sorted(feature_nos) == sorted(
            row["feature_no"] for row in read_table_rows(awkward_dir, table.name)
        )
        assert len(set(reasons.values()) - {None}) >= 2


def test_regional_index_writes_json_arrays_partitioned_by_source(
    spark, tiny_dir, tmp_path
):
    records_df = build_regional_records(
        load(spark, tiny_dir, INVENTORY), load_harmonised(spark, tiny_dir)
    )

    write_regional_index(records_df, load(spark, tiny_dir, SPECIES), tmp_path)

    files = {
        name: json.loads(content)
        for name, content in read_directory(get_current_version(tmp_path).path).items()
    }
    assert all(
        list(group_rows_by(entries, "source")) == [name.split("/")[0]]
        for name, entries in files.items()
    )
    assert_same_rows(
        [entry for entries in files.values() for entry in entries],
        run_reference_sql(tiny_dir, "regional_map_index"),
    )


def test_zoom_level_can_be_read_from_its_partition_directory(spark, tiny_dir):
    (partition_dir,) = {
        path.rpartition("/")[0]
        for path in map_tile_pyramid(spark, tiny_dir).inputFiles()
        if "/zoom=12/" in path
    }

    zoom_df = spark.read.parquet(partition_dir).selectExpr("12 AS zoom", "*")

    assert_same_rows(
        zoom_df,
        group_rows_by(run_reference_sql(tiny_dir, "map_tile_pyramid"), "zoom")[12],
    )


def test_custom_fiscal_years_select_their_configured_layers(spark, tiny_dir):
    layers_by_year = {
        "late": ["pruning1920_streets"],
        "early": ["pruning1718_streets", "pruning1617_streets"],
    }
    rows_by_segment = group_rows_by(
        (
            row
            for row in read_table_rows(tiny_dir, "pruning_segments")
            if row["segment"]
        ),
        "segment",
    )

    actual = set(
        tree_pruning_year(spark, tiny_dir, layers_by_year)
        .select("segment", "pruning_year")
        .collect()
    )

    assert {year for _, year in actual} == {"late", "early", None}
    for segment, year in actual:
        source_layers = {row["source_layer"] for row in rows_by_segment[segment]}
        assert year == next(
            (
                label
                for label, layers in layers_by_year.items()
                if source_layers.intersection(layers)
            ),
            None,
        )
