"""End-to-end tests of the CLI jobs using real input and output directories. All data is synthetic."""

import csv
import gzip
import json
from datetime import UTC, datetime
from operator import itemgetter
from pathlib import Path

import pytest

from arborline import cli
from arborline.plans.spatial.schedules import SCHEDULE_FIELDS
from arborline.schemas import HERITAGE, SPECIES, UPDATES
from arborline.sinks.merge_table import MergeTable
from arborline.sinks.tables import read_output
from arborline.sinks.versions import get_current_version
from arborline.strict import DataQualityError
from tests.builders import (
    make_dbf_bytes,
    make_table_df,
    read_directory,
    make_table_csv,
    make_shp_bytes,
    make_square_ring,
    write_directory,
)

# The same location in degrees and in state-plane feet.
SAMPLE_LOCATION = {"latitude": 34.0120863, "longitude": -118.4923077}
X, Y = 6412469.678, 1827145.959
MULTILINE_STORY = '"Old\n\nand tall"'
TREES = [
    {
        "tree_id": 1,
        "species_id": 75,
        "name_botanical": "Elm",
        "address": "1",
        "street": "A ST",
        **SAMPLE_LOCATION,
    },
    {
        "tree_id": 2,
        "species_id": 56,
        "name_botanical": "Yew",
        "name_common": ' the "odd", one ',
    },
    {
        "tree_id": 1,
        "species_id": 75,
        "name_botanical": "Oak",
        "dbh_min": 0,
        "location_description": "Median",
        **SAMPLE_LOCATION,
    },
]
CSV_FILES = {
    "inventory/trees.csv": make_table_csv(TREES),
    "species.csv": make_table_csv(
        [{"species_id": 75, "botanical_name": "Oak", "nativity": "native"}], SPECIES
    ),
    "heritage/register.csv": make_table_csv(
        [{"tree_id": 1, "heritage_text": MULTILINE_STORY}], HERITAGE
    ),
}
CSV_INPUT_ARGS = "--inventory ~/in/inventory/trees.csv --species ~/in/species.csv --heritage ~/in/heritage/register.csv"
PLANTING_FIELDS = ["SEGMENT", "YEAR", "REPLACE"]
SHAPEFILES = {
    "TreePlanting_Streets.shp": make_shp_bytes(13, [[[(X, Y), (X + 90, Y)]]]),
    "TreePlanting_Streets.dbf": make_dbf_bytes(
        PLANTING_FIELDS, [["0000S", 2021.0, "Ash"]]
    ),
    "TreePlanting_Medians.shp": make_shp_bytes(
        3, [[[(X, Y + 20), (X + 90, Y + 20)]], None]
    ),
    "TreePlanting_Medians.dbf": make_dbf_bytes(
        PLANTING_FIELDS, [["0000M", 2022.0, "Fig"], ["0000X", None, None]]
    ),
    "years/pruning1819_medians.shp": make_shp_bytes(3, [None, None]),
    "years/pruning1819_medians.dbf": make_dbf_bytes(
        ["SEGMENT"], [["0000M"], ["0000M"]]
    ),
    "pruning_zones.shp": make_shp_bytes(5, [[make_square_ring(X - 50, Y - 50, 200)]]),
    "pruning_zones.dbf": make_dbf_bytes(["Id"], [[4]]),
}


@pytest.fixture
def run(spark, tmp_path):
    """Write the input files and return a CLI runner that expands '~' to the test's temporary directory."""
    write_directory(tmp_path / "in", CSV_FILES)
    write_directory(tmp_path / "layers", SHAPEFILES)
    return lambda command: cli.main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


def read_current_files(output_path):
    return read_directory(get_current_version(output_path).path)


def read_map_index(site_files):
    return [
        entry
        for name, content in site_files.items()
        if name.startswith("data/map/")
        for entry in json.loads(content)
    ]


def test_quarantines_malformed_records_and_publishes_valid_ones_with_split_index(
    spark, run, tmp_path
):
    write_directory(
        tmp_path / "in",
        {
            "inventory/trees.csv": make_table_csv([*TREES, {"tree_id": "n/a"}])
            + f"4,5\n5{',' * 23}\n"
        },
    )

    run(f"release {CSV_INPUT_ARGS} --output ~/out")
    run("publish --index-in-parts --input ~/out --output ~/served")

    quarantine_df = read_output(spark, tmp_path / "out/reports/quarantined_records")
    assert sorted(quarantine_df.select("row_no", "reason").collect()) == [
        (4, "tree_id is not an integer"),
        (5, "wrong number of cells"),
        (6, "wrong number of cells"),
    ]
    published = read_directory(tmp_path / "served/files")
    parts = [
        gzip.decompress(published[path])
        for path in json.loads(gzip.decompress(published["data/map_parts.json"]))
    ]
    assert sorted(entry["tree_id"] for part in parts for entry in json.loads(part)) == [
        1,
        1,
        2,
    ]


def test_bundled_release_is_published_as_one_file_per_tree(run, tmp_path):
    run(f"release {CSV_INPUT_ARGS} --bundled --output ~/out")
    run("publish --input ~/out --output ~/served")

    bundle = json.loads(
        gzip.decompress(
            read_current_files(tmp_path / "out/site")["data/tree_bundles/0.json.gz"]
        )
    )
    published = read_directory(tmp_path / "served/files/data/trees")
    assert [json.loads(published[name]) for name in ("1.json", "2.json")] == bundle


def test_check_links_reports_truncated_and_missing_files(spark, run, tmp_path):
    run(f"release {CSV_INPUT_ARGS} --output ~/out")
    site_dir = Path(get_current_version(tmp_path / "out/site").path)
    part_paths = [
        *json.loads((site_dir / "data/map_parts.json").read_text()),
        "data/map/gone.json",
        "../_CURRENT",
    ]
    write_directory(
        site_dir,
        {
            "data/trees/2.json": '{"tree_id": 2',
            "data/map_parts.json": json.dumps(part_paths),
        },
    )

    with pytest.raises(DataQualityError, match="broken links"):
        run("check-links --input ~/out/site --output ~/broken")

    assert sorted(read_output(spark, tmp_path / "broken").collect()) == [
        ("../_CURRENT", "index", 1),
        ("data/map/gone.json", "index", 1),
        ("data/trees/2.json", "document", 1),
    ]


def test_release_reports_skipped_layers_and_fails_only_in_strict_mode(
    spark, run, tmp_path
):
    unused_layer = {
        f"pruning_zones_old.{ext}": SHAPEFILES[f"pruning_zones.{ext}"]
        for ext in ("shp", "dbf")
    }
    write_directory(
        tmp_path / "layers", {**unused_layer, "east/pruning_zones.shp": b""}
    )
    command = f"release {CSV_INPUT_ARGS} --spatial --shapefiles ~/layers --output ~/out"

    run(command)

    assert sorted(
        read_output(spark, tmp_path / "out/reports/skipped_layers").collect()
    ) == [
        ("east/pruning_zones", True, "the .dbf file is missing"),
        ("pruning_zones_old", False, "no stage uses this layer"),
    ]
    excluded_df = read_output(spark, tmp_path / "out/reports/set_aside_features")
    assert excluded_df.select("layer_path", "record_no").collect() == [
        ("TreePlanting_Medians", 2)
    ]
    with pytest.raises(DataQualityError, match="unreadable layers"):
        run(f"{command} --strict")


def test_release_landed_ingests_each_file_once_and_quarantines_invalid_input(
    spark, run, tmp_path
):
    command = "release-landed --input ~/in --species ~/in/species.csv --output ~/out"
    new_files = {
        "more 1%.csv": make_table_csv([{"tree_id": 3}, {"tree_id": "x"}]) + "4,5\n",
        "old.csv": "Id\n1\n",
    }
    run(command)
    write_directory(tmp_path / "in/inventory", new_files)
    run(command)

    index = read_map_index(read_current_files(tmp_path / "out/site"))
    assert sorted(map(itemgetter("tree_id", "heritage"), index)) == [
        (1, True),
        (1, True),
        (2, False),
        (3, False),
    ]
    quarantine_df = MergeTable(
        spark, tmp_path / "out/ingest/inventory/quarantine"
    ).read()
    assert sorted(
        quarantine_df.selectExpr(
            "file_path", "record_no", "substring_index(reason, ',', 1)"
        ).collect()
    ) == [
        ("inventory/more 1%.csv", 2, "tree_id is not an integer"),
        ("inventory/more 1%.csv", 3, "2 cells under 23 headers"),
        ("inventory/old.csv", None, "missing headers: Tree ID"),
    ]


def test_audit_reports_full_rows_for_unknown_species(run, tmp_path):
    run(
        "audit --inventory ~/in/inventory/trees.csv --species ~/in/species.csv --output ~/out"
    )

    part_files = Path(get_current_version(tmp_path / "out").path).glob("*.csv")
    (row,) = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert row == {
        "row_no": "2",
        **next(csv.DictReader(make_table_csv([TREES[1]]).splitlines())),
    }


def test_audit_validates_species_schema_first(run, tmp_path):
    with pytest.raises(
        ValueError, match="the species table lacks the columns: species_id"
    ):
        run(
            "audit --inventory ~/in/heritage/register.csv --species ~/in/heritage/register.csv --output ~/out"
        )
    assert not (tmp_path / "out").exists()


def make_feature_collection(*properties):
    point = {"type": "Point", "coordinates": [-118.5, 34.25]}
    return json.dumps(
        {
            "features": [
                {"properties": props, "geometry": point} for props in properties
            ]
        },
        indent=1,
    )


def test_harmonise_rerun_overwrites_only_the_selected_city(spark, run, tmp_path):
    cities = {
        "arcadia/a.geojson": make_feature_collection(
            {"COM_NAME": "old elm", "ADDR": "12 ELM AVE ARCADIA CA"}
        ),
        "alhambra/b.geojson": make_feature_collection(
            {"species": "fig", "Address": 2.5, "Street": "26TH ST"}
        ),
        "artesia/c.geojson": make_feature_collection({})[:-9],
        "all/d.geojson": make_feature_collection({}),
        "bellflower/notes.txt": "none yet",
    }
    write_directory(tmp_path / "cities", cities)
    run("harmonise --input ~/cities --output ~/out")
    assert read_output(spark, tmp_path / "out/quarantine").select("city").collect() == [
        ("artesia",)
    ]
    skipped_df = read_output(spark, tmp_path / "out/skipped_folders")
    assert {row.folder for row in skipped_df.collect()} == {"all", "bellflower"}

    changes = {
        "arcadia/a.geojson": make_feature_collection({"COM_NAME": "new oak"}),
        "alhambra/b.geojson": "gone",
    }
    write_directory(tmp_path / "cities", changes)
    run(
        "harmonise --input ~/cities --output ~/out --cities arcadia --latitude-first arcadia"
    )

    trees_df = read_output(spark, tmp_path / "out/trees").select(
        "city", "name_common", "address", "latitude"
    )
    assert sorted(trees_df.collect()) == [
        ("alhambra", "Fig", "2.5 26Th St", 34.25),
        ("arcadia", "New Oak", None, -118.5),
    ]


@pytest.mark.parametrize(
    ("cities", "message"),
    [
        (
            {
                "arcadia/a.geojson": make_feature_collection({}),
                "arcadia/b.geojson": make_feature_collection(),
            },
            "more than one GeoJSON.*arcadia",
        ),
        (
            {
                "alhambra/a.geojson": make_feature_collection(
                    *({"height": f"{n} m"} for n in range(6))
                )
            },
            "alhambra.*height.*5 m",
        ),
    ],
)
def test_strict_harmonise_fails_before_writing_the_table(
    run, tmp_path, cities, message
):
    write_directory(tmp_path / "cities", cities)
    with pytest.raises(DataQualityError, match=message):
        run("harmonise --strict --input ~/cities --output ~/out")
    assert not (tmp_path / "out/trees").exists()


def test_stages_chain_through_json_files_and_preserve_unknown_fields(
    spark, run, tmp_path, awkward_dir
):
    record = {
        "tree_id": "9",
        "eol_id": "901",
        "nativity": None,
        "mine": {"a": [1.5, None]},
        "segment": "old",
        **SAMPLE_LOCATION,
    }
    write_directory(
        tmp_path / "handed",
        {"a.json": json.dumps([record, {}], indent=2), "b.json": "[{"},
    )

    run("stage spatial --input ~/handed --shapefiles ~/layers --output ~/one")
    run(f"stage media --input ~/one --recorded-media {awkward_dir} --output ~/two")
    run("stage split --input ~/two --output ~/three")

    site_files = read_current_files(tmp_path / "three/site")
    author = {"name": "", "url": "https://species.example/pages/901/media"}
    images = [{"url": "https://cdn.example/img/901_1.png", "author": author}]
    schedule = dict(zip(SCHEDULE_FIELDS, ["0000S", 2021, "Ash", None, 4]))
    assert json.loads(site_files["data/trees/9.json"]) == {
        **record,
        **schedule,
        "images": images,
    }
    assert sorted(read_map_index(site_files), key=len) == [
        {},
        {"tree_id": "9", "nativity": None, **SAMPLE_LOCATION},
    ]
    assert "img/901_1.png" in read_current_files(tmp_path / "two/records")
    quarantine_df = read_output(spark, tmp_path / "one/quarantine")
    assert quarantine_df.select("file_path", "reason").collect() == [
        ("b.json", "not valid JSON")
    ]


def test_separate_stages_produce_the_same_site_as_a_full_release(run, tmp_path):
    run(f"release {CSV_INPUT_ARGS} --output ~/whole")
    run(f"records {CSV_INPUT_ARGS} --output ~/one")
    run("stage split --input ~/one --output ~/two")

    release_files = read_current_files(tmp_path / "whole/site")
    staged_files = read_current_files(tmp_path / "two/site")
    assert sorted(read_map_index(staged_files), key=str) == sorted(
        read_map_index(release_files), key=str
    )
    for name in ("data/trees/1.json", "data/trees/2.json"):
        assert json.loads(staged_files[name]) == json.loads(release_files[name])


def test_ingest_layers_loads_features_and_reports_rejected_layers(spark, run, tmp_path):
    write_directory(tmp_path / "layers", {"alone.shp": SHAPEFILES["pruning_zones.shp"]})
    run("ingest layers --input ~/layers --output ~/out")

    assert read_output(spark, tmp_path / "out/features").count() == 6
    assert read_output(spark, tmp_path / "out/rejected_layers").collect() == [
        ("alone", "the .dbf file is missing")
    ]


def test_refresh_layers_updates_stored_release_from_new_layer_version_in_geographic_crs(
    spark, run, tmp_path
):
    run(f"refresh-layers {CSV_INPUT_ARGS} --shapefiles ~/layers --output ~/out")
    crs_wkt = 'GEOGCS["G",DATUM["D",SPHEROID["S",6378137,298.26]],PRIMEM["Greenwich",0],UNIT["Degree",0.01745329252]]'
    zone_files = {
        "shp": make_shp_bytes(5, [[make_square_ring(-118.5, 34, 0.02)]]),
        "dbf": make_dbf_bytes(["Id"], [[5]]),
        "prj": crs_wkt,
    }
    write_directory(
        tmp_path / "layers",
        {f"pruning_zones.{ext}": content for ext, content in zone_files.items()},
    )

    run("refresh-layers --shapefiles ~/layers --site --output ~/out --publish ~/served")

    document = json.loads(
        read_current_files(tmp_path / "out/site")["data/trees/1.json"]
    )
    assert itemgetter(*SCHEDULE_FIELDS)(document) == (
        "0000M",
        2022,
        "Fig",
        "2018-2019",
        5,
    )
    assert (
        json.loads((tmp_path / "served/files/data/trees/1.json").read_bytes())
        == document
    )


def test_harmonise_uses_inferred_layout_for_new_city(spark, run, tmp_path):
    write_directory(
        tmp_path / "cities",
        {
            "newton/a.geojson": make_feature_collection(
                {"Taxon": "OAK"}, {"Taxon": "yew", "Note": None}
            )
        },
    )

    run(
        "infer-layouts --input ~/cities --inventory ~/in/inventory/trees.csv --output ~/proposed"
    )
    layout_path = (
        get_current_version(tmp_path / "proposed/layouts")
        / "newton/a.geojson.layout.json"
    )
    run(
        f"harmonise --input ~/cities --layouts {layout_path} --cities newton --output ~/out"
    )

    trees_df = read_output(spark, tmp_path / "out/trees").select(
        "city", "name_botanical"
    )
    assert sorted(trees_df.collect()) == [("newton", "Oak"), ("newton", "Yew")]


def test_mirror_copies_all_landed_files_unchanged(run, tmp_path):
    write_directory(
        tmp_path / "in",
        {"latin.txt": b"caf\xe9", "empty": b"", "_u.csv": "1", ".deep/er/_x": "2"},
    )
    run("mirror --input ~/in --output ~/out")
    assert read_directory(tmp_path / "out/files") == read_directory(tmp_path / "in")


def test_query_can_be_run_by_name(spark, run, tmp_path, tiny_dir):
    run(f"query city_source_discovery --input {tiny_dir} --output ~/out")
    assert read_output(spark, tmp_path / "out").where("registered").count() == 9


def test_missing_option_is_a_usage_error(run, capsys):
    with pytest.raises(SystemExit):
        run("stream enrich --input ~/in --output ~/out")
    assert "--shapefiles or --layer-tables is required" in capsys.readouterr().err


def test_each_merged_batch_can_be_published(spark, run, tmp_path):
    new_tree = {
        "update_id": 1,
        "tree_id": 3,
        "modified_at": datetime(2020, 1, 1, tzinfo=UTC),
        "is_deleted": False,
    }
    make_table_df(spark, UPDATES, new_tree).write.parquet(
        str(tmp_path / "updates.parquet")
    )
    options = "--species ~/in/species.csv --heritage ~/in/heritage/register.csv --output ~/stored --publish ~/served"

    run(f"merge --inventory ~/in/inventory/trees.csv {options}")
    run(f"merge --updates ~/updates.parquet {options}")

    published = read_directory(tmp_path / "served/files")
    (part,) = json.loads(published["data/map_index.json"])["children"]
    assert [
        entry["tree_id"]
        for entry in json.loads(gzip.decompress(published[part["path"]]))
    ] == [1, 2, 3]
    assert json.loads(published["data/trees/3.json"])["tree_id"] == 3
