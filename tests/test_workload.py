"""Tests for the pruning workload query: shuffle counts and results on edge-case rows."""

import re

import pytest

from arborline.plans.maintenance.pruning import pruning_workload, compute_workload
from arborline.plans.spatial.schedules import load_layers
from arborline.schemas import HERITAGE, INVENTORY
from tests.builders import make_table_df
from tests.comparing import assert_same_rows, run_reference_sql, read_table_rows


@pytest.fixture
def shuffles(spark, tiny_dir, configure, capsys):
    """Return the input columns of each shuffle in the query plan, with automatic broadcast joins disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pruning_workload(spark, tiny_dir).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_deduplicates_inventory_only_once(shuffles):
    assert sum("row_no" in columns for columns in shuffles) == 1


def test_large_register_adds_no_tree_shuffle_and_large_schedules_add_one_with_few_columns(
    shuffles,
):
    tree_shuffles = [columns for columns in shuffles if "dbh_min" in columns]

    assert len(tree_shuffles) == 5
    assert tree_shuffles[-1] == {
        "dbh_min",
        "heritage",
        "layer",
        "segment",
        "pruning_zone",
    }


@pytest.mark.parametrize(
    ("listed", "n_heritage"), [([], 0), ([1, 1, 9], 1), ([None, None, 2], 2)]
)
def test_null_and_duplicate_ids_count_as_one_tree_each(
    spark, tiny_dir, listed, n_heritage
):
    inventory_df = make_table_df(
        spark, INVENTORY, *({"tree_id": tree_id} for tree_id in [None, None, 1, 1, 2])
    )
    heritage_df = make_table_df(
        spark, HERITAGE, *({"tree_id": tree_id} for tree_id in listed)
    )

    result_df = compute_workload(
        inventory_df, heritage_df, load_layers(spark, tiny_dir)
    )

    assert result_df.select("n_trees", "n_heritage").collect() == [(3, n_heritage)]


def test_matches_reference_sql_with_superseded_records_and_invalid_coordinates(
    spark, tiny_dir
):
    inventory_rows, heritage_rows = (
        read_table_rows(tiny_dir, table.name) for table in (INVENTORY, HERITAGE)
    )
    overrides = [
        {},
        {"latitude": None},
        {"latitude": 33.9},
        {"longitude": 0.0},
        {"name_botanical": "Stump"},
    ]
    overrides += [
        {"location_description": "Median"},
        dict.fromkeys(["name_botanical", "location_description", "dbh_min"]),
    ]
    duplicate_rows = [
        row | overrides[n % len(overrides)] | {"row_no": (-1) ** n * (10**6 + n)}
        for n, row in enumerate(inventory_rows)
    ]
    trees = [*inventory_rows, *duplicate_rows]

    result_df = compute_workload(
        make_table_df(spark, INVENTORY, *trees),
        make_table_df(spark, HERITAGE, *heritage_rows),
        load_layers(spark, tiny_dir),
    )

    assert_same_rows(
        result_df, run_reference_sql(tiny_dir, "pruning_workload", tree_inventory=trees)
    )


def test_empty_inventory_returns_empty_workload(spark, tiny_dir):
    assert compute_workload(
        make_table_df(spark, INVENTORY),
        make_table_df(spark, HERITAGE),
        load_layers(spark, tiny_dir),
    ).isEmpty()
