"""Tests for the Spark query plan properties that the jobs rely on at scale."""

import re

import pytest

from arborline.operators.keyed import keep_last, join_dimension
from arborline.operators.nearest_line import LineIndex
from arborline.plans.inventory.extracts import get_first_records
from arborline.plans.inventory.trees import get_current_trees
from arborline.plans.spatial.snapping import find_nearest_lines
from arborline.schemas import INVENTORY, PLANTING
from arborline.scratch import checkpoint_eagerly
from arborline.sources.tables import load

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SKEW_JOIN_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_current_trees_deduplicates_before_shuffle_and_prunes_columns(
    spark, tiny_dir, plan_of
):
    plan = plan_of(get_current_trees(load(spark, tiny_dir, INVENTORY)).select("street"))

    assert re.search(r"row_number\(\), 1, Partial", plan)
    assert "ReadSchema: struct<row_no:bigint,tree_id:bigint,street:string>" in plan


def test_snapping_uses_skew_join_in_both_passes(spark, tiny_dir, configure, plan_of):
    configure(SKEW_JOIN_CONF)
    skewed_df = spark.range(0, 20_000, numPartitions=8).selectExpr(
        "id AS row_no",
        "id AS tree_id",
        "33.852D AS latitude",
        "-119.288D AS longitude",
        "'' AS location_description",
    )

    snapped_df = (
        find_nearest_lines(
            checkpoint_eagerly(skewed_df), load(spark, tiny_dir, PLANTING)
        )
        .groupBy("segment")
        .count()
    )

    assert [
        (row.segment is not None, row["count"]) for row in snapped_df.collect()
    ] == [(True, 20_000)]
    assert (
        len(re.findall(r"\(\d+\) SortMergeJoin\(skew=true\)", plan_of(snapped_df))) == 2
    )


def test_hot_key_uses_skew_join_when_dimension_is_too_large_to_broadcast(
    spark, configure, plan_of
):
    configure(SKEW_JOIN_CONF)
    fact_df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "id", "IF(id % 10 = 0, id, 0) AS key"
    )
    dimension_df = keep_last(
        spark.range(1000).selectExpr("id DIV 2 AS key", "id AS version"),
        ["key"],
        ["version"],
    )

    joined_df = (
        join_dimension(fact_df, dimension_df, ["key"])
        .groupBy("key")
        .sum("id", "version")
    )
    joined_df.collect()

    assert "skew=true" in plan_of(joined_df)


def test_capped_extract_pushes_down_upper_bound_filter(spark, tiny_dir, plan_of):
    inventory_df = load(spark, tiny_dir, INVENTORY)
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(tree_id",
        plan_of(get_first_records(inventory_df, 10, inventory_df.count())),
    )


def test_edge_with_outlier_vertex_is_indexed_only_in_cells_along_it(spark):
    outlier_line_expr = "array(array(named_struct('x', 1e3D, 'y', 1e3D), named_struct('x', -7e6D, 'y', -6e6D))) AS parts"
    grid = LineIndex.build(
        spark.range(1).selectExpr("id AS line", outlier_line_expr), [], 0.5
    ).grid

    for side in (30, 300):
        points_df = grid.locate(
            spark.range(side * side), f"1000D - id % {side}", f"1000D - id DIV {side}"
        )
        assert side <= grid.fine_entries(points_df).count() <= 4 * side
