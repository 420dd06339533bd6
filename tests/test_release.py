"""Tests for resuming and rerunning a release, and for the files written by the map jobs."""

import dataclasses
import gzip
import hashlib
import json

import pytest

from arborline.plans.inventory.extracts import write_capped_extract
from arborline.plans.maps.tiles import read_cell, write_geohash_index
from arborline.schemas import HERITAGE, INVENTORY, MEDIA_IMAGES, SPECIES, UPDATES
from arborline.sinks.reports import read_report
from arborline.sinks.versions import get_current_version
from arborline.sources.tables import load, read_csv
from tests.comparing import assert_same_rows, rows_of, run_reference_sql


@pytest.fixture
def inputs(spark, awkward_dir):
    return [load(spark, awkward_dir, table) for table in (INVENTORY, SPECIES, HERITAGE)]


def raise_connection_error(keys):
    raise ConnectionError


def test_reading_geohash_cell_uses_predicate_pushdown(spark, inputs, tmp_path, capsys):
    write_geohash_index(inputs[0], tmp_path, precision=6)

    cell_df = read_cell(spark, tmp_path, "t0000")

    cell_df.explain("formatted")
    assert "StringStartsWith(geohash,t0000)" in capsys.readouterr().out
    assert cell_df.select("longitude", "geohash", "cell").collect() == [
        (45.0, "t00000", "t0000")
    ]


def test_capped_extract_keeps_first_rows_and_reports_omitted_count(
    spark, inputs, awkward_dir, tmp_path
):
    all_rows = run_reference_sql(awkward_dir, "inventory_capped_extract")

    assert_same_rows(write_capped_extract(inputs[0], tmp_path, cap=10), all_rows[:10])

    written_df = read_csv(spark, get_current_version(tmp_path))
    assert (written_df.columns, written_df.count()) == (
        list(INVENTORY.headers.values()),
        10,
    )
    assert read_report(tmp_path)["rows_left_out"] == len(all_rows) - 10
