"""Edge-case rows and skewed keys for every input table. All data, including the corrupted files, is synthetic."""

import csv
import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from arborline.schemas import INVENTORY
from tests.builders import (
    make_csv_text,
    make_dbf_bytes,
    geometry,
    make_random_pixels,
    make_png_bytes,
    make_table_csv,
    make_shp_bytes,
    make_square_ring,
)

NAN, INF = math.nan, math.inf
NO_BREAK = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"
MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
DEGREES_PER_METRE = 1 / 111_195
START_TIME = datetime(2020, 3, 7, 22, 30, tzinfo=UTC)
PAGE_IDS = range(900, 912)


def _make_tree_rows(base_tree: dict, streets: list[dict]) -> list[dict]:
    rng = random.Random(1)
    latitude = base_tree["latitude"]
    longitude = base_tree["longitude"]
    positions = [
        (NAN, longitude),
        (latitude, INF),
        (90.0, 0.0),
        (10.0, -180.0),
        (None, 5.0),
        (0.0, -0.0),
        (0.0, 45.0),
        (89.99999, 10.0),
        (89.99999, -170.0),
        (-16.5, 179.99999),
        (-16.5, -179.99999),
        (86.0, 1.0),
        (longitude, latitude),
        (latitude, -longitude),
        (-longitude, latitude),
        (-latitude, longitude),
    ]
    names = [
        None,
        "",
        " ",
        f"Odd{NO_BREAK} oak ",
        "ODD OAK",
        "Odd oka",
        "Édd oak",
        "Odd 🌳oak",
        "Odd",
        "Od",
        "Stump",
        "stump",
        " Leading",
        'Say "oak", twice',
        "Twice",
        "twice ",
        *(f"Pictured {page_id}" for page_id in PAGE_IDS),
    ]
    dates = [
        "02/30/2018 02:05:00 PM",
        "02/29/2016 12:00:00 AM",
        "03/27/2018 13:05:00 PM",
        "3/27/2018 02:05:00 PM",
        "03/27/2018 02:05:00 PM\n",
        "09/30/2018 02:30:00 AM",
        "03/27/2018 02:05:00 pm",
        None,
    ]
    addresses = [
        "007B",
        "150",
        "250",
        "1234567890",
        "999999999",
        "A1",
        "",
        None,
        "5000",
        "-3",
    ]
    overrides = [
        *({"latitude": lat, "longitude": lon} for lat, lon in positions),
        *(
            {"name_botanical": name, "species_id": rng.choice([None, 1, 2, 77])}
            for name in names
        ),
        *({"date_modified": date, "species_id": 78} for date in dates),
        *(
            {"address": address, "street": f" odd{EM_SPACE} WAY", "latitude": None}
            for address in addresses
        ),
        *(
            {
                "address": str(street["left_from"]),
                "street": street["full_name"],
                "longitude": NAN,
            }
            for street in streets[:5]
        ),
        *(
            {"location_description": text}
            for text in ("MEDIAN", "median ", None, "Median")
        ),
        {
            "height_min": 9,
            "height_max": 3,
            "dbh_min": 0,
            "dbh_max": None,
            "district": None,
        },
        {"dbh_min": 9, "dbh_max": 3, "name_common": None},
        # Spatial skew: many trees at one point, and dense clusters whose closest trees are barely within neighbour range.
        *({"latitude": latitude + 40 * DEGREES_PER_METRE} for _ in range(520)),
        *(
            {
                "latitude": latitude + (offset_m + rng.random()) * DEGREES_PER_METRE,
                "longitude": longitude + rng.random() * DEGREES_PER_METRE,
            }
            for offset_m in (100, 110.9, 122, 124.9)
            for _ in range(40)
        ),
    ]
    default_position = {"latitude": latitude - 30 * DEGREES_PER_METRE}
    rows = [
        {**base_tree, **default_position, "tree_id": 1000 + i, **override}
        for i, override in enumerate(overrides)
    ]
    rows += [{**base_tree, "tree_id": 7, "dbh_min": i % 3} for i in range(300)]
    rows += [
        {**base_tree, "tree_id": tree_id, "latitude": NAN}
        for tree_id in (-5, -5, 2**63 - 1, 0)
    ]
    return rows


def _make_update_rows(base_tree: dict) -> list[dict]:
    rng = random.Random(2)
    rows = []

    def add_update(
        tree_id: int,
        modified_at: datetime | None,
        delay: timedelta = timedelta(hours=3),
        **overrides: object,
    ) -> None:
        timestamps = {
            "modified_at": modified_at,
            "received_at": (modified_at or START_TIME) + delay,
        }
        rows.append(
            {
                **base_tree,
                "tree_id": tree_id,
                "is_deleted": False,
                "district": 500,
                **timestamps,
                **overrides,
            }
        )

    for _ in range(250):
        modified_at = START_TIME + timedelta(
            hours=rng.randrange(-60, 60) * rng.choice([1, 20])
        )
        name = rng.choice(["Stump", "Vacant site", "Odd oak", "Twice", None])
        delay = timedelta(days=rng.choice([0, 0, 3, 6, 50]))
        add_update(
            7,
            modified_at,
            delay,
            name_botanical=name,
            is_deleted=rng.random() < 0.1,
            species_id=rng.choice([77, 79, None]),
        )
    # One three-day session with events exactly an hour apart; some gaps are filled by events that arrive days late.
    for hour in range(0, 24 * 3):
        add_update(
            2000 + hour % 5,
            datetime(2020, 2, 28, tzinfo=UTC) + timedelta(hours=hour),
            timedelta(days=hour % 7),
            district=501,
        )
    for delay in (
        timedelta(hours=168),
        timedelta(hours=168, microseconds=1),
        timedelta(microseconds=-1),
        timedelta(0),
    ):
        add_update(1001, START_TIME, delay, district=502)
    add_update(1001, START_TIME + timedelta(hours=1, microseconds=1), district=502)
    add_update(1002, None)
    add_update(1002, datetime(1970, 1, 1, tzinfo=UTC), timedelta(days=18_300))
    add_update(1003, START_TIME, district=None, latitude=NAN)
    add_update(1004, START_TIME, is_deleted=True)
    add_update(1004, START_TIME - timedelta(days=1), timedelta(days=90))
    add_update(1030, START_TIME, name_botanical="Stump", dbh_min=None)
    add_update(2100, START_TIME, name_botanical="Twice", dbh_min=None, dbh_max=None)
    add_update(2100, START_TIME + timedelta(days=2), name_botanical="Vacant site")
    add_update(2101, START_TIME, name_botanical="Pictured later")
    return rows


def _species() -> list[dict]:
    return [
        {
            "botanical_name": "Odd oak",
            "species_id": 1,
            "eol_id": 0,
            "nativity": "NATIVE",
            "tree_form": "0",
        },
        {
            "botanical_name": "Twice",
            "species_id": 2,
            "eol_id": 5,
            "tree_form": "vase",
            "nativity": "native",
        },
        {"botanical_name": "Twice", "species_id": 3, "tree_form": "", "nativity": " "},
        {
            "botanical_name": f"{NO_BREAK}TWICE\t",
            "species_id": 4,
            "iucn_status": "endangered",
        },
        {"botanical_name": None, "species_id": 5, "family_botanical_name": "Nameless"},
        {"botanical_name": "O", "species_id": 6},
        {"botanical_name": "Pictured later", "species_id": 7, "eol_id": 950},
        *(
            {
                "botanical_name": f"Pictured {page_id}",
                "species_id": page_id,
                "eol_id": page_id,
            }
            for page_id in PAGE_IDS
        ),
    ]


def _make_planting_rows(origin: tuple[float, float]) -> list[dict]:
    def make_line(segment: str | None, *parts: list, **overrides: object) -> dict:
        geom_lines = geometry(*parts, origin=origin)
        return {
            "layer": "street",
            "segment": segment,
            "geom_type": "LineString",
            "geom_lines": geom_lines,
            **overrides,
        }

    short_line = [(50, 60), (400, 90)]
    address_fields = {
        "full_name": "Odd Way",
        "left_from": 199,
        "left_to": 1,
        "right_from": 100,
        "right_to": None,
    }
    return [
        make_line(
            "ODD01",
            short_line,
            plant_year=2020.9,
            replace_species="Odd oak",
            **address_fields,
        ),
        make_line(
            "ODD01", short_line, layer="median", plant_year=NAN, replace_species=""
        ),
        make_line(
            "ODD02",
            [(400, 90), (400, 90)],
            plant_year=1e12,
            **{**address_fields, "left_from": 150, "left_to": 2**31 - 1},
        ),
        make_line("ODD03", [(-9e5, 700), (9e5, 760)], plant_year=-INF),
        make_line(
            "ODD04",
            [(0, 0), (-300, 5)],
            [(-900, 5), (400, 90)],
            geom_type="MultiLineString",
        ),
        make_line("odd04", [(-5000, 0), (-5100, 0), (-5000, 0)]),
        make_line("ODD04", [(-5000, 0), (-5000, -200)]),
        *(
            make_line(
                "ODD05",
                [(600, 500), (900, 520)],
                plant_year=2021.0,
                replace_species="Twice",
            )
            for _ in range(40)
        ),
        make_line("ODD06", [(900, 900), (1e150, 1e150), (950, 900)]),
        make_line("BAD01", [(0, 0), (NAN, 1)]),
        make_line("BAD02", [(0, 0)]),
        make_line("BAD03"),
        make_line("BAD04", short_line, geom_type="Polygon"),
        make_line("BAD05", short_line, layer="alley"),
        make_line("BAD06", geom_lines=[None]),
        make_line("BAD07", geom_lines=[[None, {"x": None, "y": 1.0}]]),
        make_line(None, short_line),
    ]


def _zones(origin: tuple[float, float]) -> list[dict]:
    def make_zone(zone_id: int | None, *rings: list) -> dict:
        return {"zone_id": zone_id, "geom_rings": geometry(*rings, origin=origin)}

    angles = [step * math.tau / 400 for step in range(400)]
    star = [
        (
            700 + (500 + 300 * math.sin(9 * angle)) * math.cos(angle),
            700 + 600 * math.sin(angle),
        )
        for angle in angles
    ]
    return [
        make_zone(
            900,
            make_square_ring(-4e5, -4e5, 9e5),
            make_square_ring(100, 100, 500)[::-1],
            make_square_ring(200, 200, 250),
        ),
        make_zone(-1, star + star[:1]),
        make_zone(None, make_square_ring(-200, -200, 700)),
        make_zone(901, [(0, 0), (1500, 1400), (1500, 0), (0, 1500), (0, 0)]),
        make_zone(902, [(0, 0), (700, 900), (350, 450), (0, 0)]),
        *(make_zone(903 + i % 2, make_square_ring(900, 300, 400)) for i in range(3)),
        make_zone(910, make_square_ring(0, 0, 900)[:-1]),
        make_zone(911, [(0, 0), (0, NAN), (900, 900), (0, 0)]),
        make_zone(912, []),
        make_zone(913),
    ]


def _make_city_feature_rows(base_tree: dict) -> list[dict]:
    def make_feature(
        coordinates: object = (
            base_tree["longitude"],
            base_tree["latitude"] + 40.5 * DEGREES_PER_METRE,
        ),
        **properties: object,
    ) -> str:
        return json.dumps(
            {
                "properties": properties,
                "geometry": {"type": "Point", "coordinates": coordinates},
            }
        )

    name = base_tree["name_common"]
    payloads = [
        make_feature(
            species="o'neil  plane-TREE 26TH",
            botanical="ÉCLAIR ñandú",
            Address=12.0,
            Street="26TH ST",
            address="x",
        ),
        make_feature(
            species=f" {name.upper()}{NO_BREAK}",
            DBH=f"{EM_SPACE}07-12\t",
            height="60+",
            EstValue="1e3",
            InventoryID=" 7",
        ),
        make_feature(
            species="", DBH="7-12", height="", EstValue="NaN", Address=None, Street="A"
        ),
        make_feature(
            species=12, DBH=" -- ", height=True, EstValue=" 5", extra={"a": [1, 2.5]}
        ),
        *(
            make_feature(coordinates, species="Stump")
            for coordinates in (["1", "2"], [1], None, [[1, 2]], [500, 1, "z"], [0, 0])
        ),
        *(
            make_feature(
                species=name, DBH="31+", height="01-15", EstValue=100.0, InventoryID=1
            )
            for _ in range(100)
        ),
        '{"properties": "none", "geometry": 5}',
        "{}",
        " \n{} ",
        "{} junk",
        "[{}]",
        "null",
        "{'a': 1}",
        "",
        None,
    ]
    edge_case_paths = [
        "artesia/second.geojson",
        "loose.geojson",
        "Arcadia/trees.geojson",
        "/x.geojson",
        "arcadia/trees.GEOJSON",
    ]
    return [
        *(
            {"file_path": "bellflower/trees 2019.geojson", "feature_json": payload}
            for payload in payloads
        ),
        *(
            {
                "file_path": "arcadia/trees.geojson",
                "feature_json": make_feature(ADDR=address),
            }
            for address in ("5 ARCADIA WAY ARCADIA", "arcadia")
        ),
        *(
            {
                "file_path": "beverly-hills/trees.geojson",
                "feature_json": make_feature(HEIGHT_RAN=height_range),
            }
            for height_range in (">60", "------", " ")
        ),
        *(
            {"file_path": path, "feature_json": make_feature(species="elm")}
            for path in edge_case_paths
        ),
    ]


def _pages() -> list[dict]:
    def make_page(*data_objects: object) -> str:
        return json.dumps({"taxonConcept": {"dataObjects": data_objects}})

    def make_image(name: str, rights_holder: object = None) -> dict:
        return {
            "eolMediaURL": f"https://odd.example/{name}",
            "rightsHolder": rights_holder,
        }

    bodies = [
        make_page(
            make_image("a.png", f"\t Ann{NO_BREAK}\n"),
            make_image("a.png", 5),
            make_image("b.PNG?size=1"),
            make_image("cut.png"),
        ),
        make_page(
            make_image("a.png"), make_image("cut.png"), make_image("b.PNG?size=1")
        ),
        make_page(make_image("a.png"), {"eolMediaURL": 5}, make_image("a.png")),
        make_page("text", None, make_image("a.png")),
        make_page(make_image("bare")),
        make_page(make_image("a.png"), make_image("gone.png")),
        make_page(make_image("a.png")) + "}",
        '{"taxonConcept": {"dataObjects": {"eolMediaURL": "x"}}}',
        '{"taxonConcept": []}',
        '{"taxonConcept": {}}',
        f"[{make_page(make_image('a.png'))}]",
    ]
    rows = [
        {"eol_id": eol_id, "http_status": 200, "response_body": body}
        for eol_id, body in zip(PAGE_IDS, bodies)
    ]
    return [*rows, {"eol_id": 950, "http_status": 200, "response_body": bodies[0]}]


def _images() -> list[dict]:
    valid_png = make_png_bytes(make_random_pixels(7, 5), filters=range(5))
    bodies = {
        "a.png": valid_png,
        "bare": valid_png,
        "b.PNG?size=1": make_png_bytes(make_random_pixels(3, 2048, 1)),
        "cut.png": valid_png[:-5],
        "flipped.png": valid_png[:70] + b"?" + valid_png[71:],
        "alpha.png": make_png_bytes(make_random_pixels(2, 2, 4)),
        "laced.png": make_png_bytes(make_random_pixels(1, 1), interlace=1),
        "none.png": None,
    }
    rows = [
        {
            "image_url": f"https://odd.example/{name}",
            "http_status": 200,
            "image_bytes": body,
        }
        for name, body in bodies.items()
    ]
    return [
        *rows,
        {
            "image_url": "https://odd.example/gone.png",
            "http_status": 410,
            "image_bytes": valid_png,
        },
    ]


def _make_export_rows(base_tree: dict) -> list[dict]:
    headers = list(INVENTORY.headers.values())
    trees = [
        {
            **base_tree,
            "tree_id": f"{NO_BREAK}+61 ",
            "name_common": ' say "hi",\r\n\nthen go ',
            "latitude": " 3.4e1",
            "longitude": "NaN",
        },
        {
            **base_tree,
            "tree_id": 62,
            "height_min": "1.0",
            "height_max": 2**31,
            "dbh_min": "٣",
            "street": " ",
            "address": '"',
        },
        {**base_tree, "tree_id": 2**63},
        {**base_tree, "tree_id": None},
        {**base_tree, "tree_id": 62, "name_common": "x" * 100_000 + '"' * 20_000},
    ]
    record = {
        "tree_id": 5,
        "latitude": base_tree["latitude"],
        "longitude": str(base_tree["longitude"]),
        "heritage": "true",
        "note": [1, {"a": None}],
    }
    text_by_path = {
        "inventory/odd.csv": make_table_csv(trees),
        "inventory/deep/quoted.csv": MARK
        + "\r\n\n"
        + make_table_csv(trees, quoting=csv.QUOTE_ALL, lineterminator="\r\n\r\n"),
        "inventory/ragged.csv": make_table_csv(trees[:2])
        + '63,too,few\n""\n \n'
        + "64"
        + "," * 23
        + "\n65"
        + "," * 22,
        "inventory/twice.csv": make_csv_text(
            [*headers[::-1], "Tree ID", "é", "Z", "Z", ""],
            [[*range(23), 99, 1, 2, 3, 4]],
        ),
        "inventory/padded.csv": make_table_csv(trees).replace("Tree ID", "Tree ID ", 1),
        "inventory/header.csv": ",".join(headers),
        "inventory/null.csv": None,
        "inventory/mark.csv": MARK,
        "heritage/odd.csv": make_csv_text(
            ["text", "year_added", "heritage_number", "tree_id"],
            [['"A"\n\n"B"', " 1999", "x", 61], ["", "", "", 62], ["?", 1, 1, "n"]],
        ),
        "stage/twice.json": '[{"tree_id": 1, "nativity": "native", "tree_id": 2}]',
        "heritage/short.csv": "tree_id,text\n61,lost\n",
        "stage/odd.json": json.dumps(
            [
                record,
                {},
                {
                    **record,
                    "tree_id": "+5",
                    "segment": "stale",
                    "location_description": "MEDIAN",
                    "nativity": None,
                },
                {
                    "tree_id": 6.0,
                    "name_common": 12,
                    "latitude": " 1",
                    "longitude": True,
                    "heritage": False,
                },
                {
                    "tree_id": 2**63,
                    "Latitude": 1,
                    "longitude": 1e-7,
                    "iucn_status": {"a": "b"},
                    "name_botanical": "",
                },
            ]
        ),
        **{
            f"stage/bad{i}.json": text
            for i, text in enumerate(
                [
                    "[]",
                    "{}",
                    "[{}, 1]",
                    "[{}, null]",
                    "[{}] []",
                    "[[{}]]",
                    '["{}"]',
                    "[{},]",
                    None,
                ]
            )
        },
        **{
            path: "unsafe"
            for path in (
                "../escape.txt",
                "/rooted.txt",
                "a//b.txt",
                "a/./b.txt",
                "a/",
                "",
            )
        },
    }
    rows = [
        {"file_path": path, "file_text": text, "landed_at": START_TIME}
        for path, text in text_by_path.items()
    ]
    return rows + [
        {
            "file_path": "notes/hot.txt",
            "file_text": "é" * (i % 3 // 2) or None,
            "landed_at": START_TIME - timedelta(days=i // 2),
        }
        for i in range(40)
    ]


def _make_layer_file_rows(origin: tuple[float, float]) -> list[dict]:
    def make_point(x: float, y: float) -> list[list[tuple[float, float]]]:
        return [[(origin[0] + x, origin[1] + y)]]

    sites_shp = make_shp_bytes(
        11,
        [
            make_point(300, 310),
            None,
            make_point(150, 160),
            make_point(900, 300),
            make_point(NAN, 0),
            make_point(5, 5),
        ],
    )
    dbf_records = [[" 0004V", "Peña  Way", 2020.5], *[["ODD01", "", None]] * 5]
    sites_dbf = make_dbf_bytes(
        ["SEGMENT", "FULLNAME", "YEAR"], dbf_records, deleted=[6]
    )
    files = {
        "odd/vacant_sites_medians.shp": sites_shp,
        "odd/vacant_sites_medians.dbf": sites_dbf,
        "vacant_sites_streets.shp": sites_shp,
        "vacant_sites_streets.dbf": sites_dbf,
        "odd/v1.2/zones.shp": make_shp_bytes(
            25, [[make_square_ring(0, 0, 9), make_square_ring(1, 1, 2)]]
        ),
        "odd/v1.2/zones.dbf": make_dbf_bytes(["Id"], [[7]]),
        "odd/cut.shp": sites_shp[:-8],
        "odd/cut.dbf": sites_dbf,
        "odd/short.shp": sites_shp,
        "odd/short.dbf": sites_dbf[:-30],
        "odd/uneven.shp": sites_shp,
        "odd/uneven.dbf": make_dbf_bytes(["Id"], [[7]]),
        "odd/junk.shp": b"junk",
        "odd/junk.dbf": b"",
        "odd/null.shp": None,
        "odd/null.dbf": sites_dbf,
        "odd/alone.shp": sites_shp,
    }
    return [
        {"file_path": path, "file_bytes": content} for path, content in files.items()
    ]


def write_edge_case_tables(source_dir: str, output_dir: Path) -> None:
    """Copy the project's tables from ``source_dir`` to ``output_dir``, adding edge-case rows to each."""

    def read_source_table(name: str) -> pa.Table:
        return pq.read_table(f"{source_dir}/{name}.parquet")

    base_tree = next(
        row
        for row in read_source_table("tree_inventory").to_pylist()
        if all(row.values()) and 30 < row["latitude"] < 35
    )
    base_tree.pop("row_no")
    streets = [
        row
        for row in read_source_table("planting_segments").to_pylist()
        if row["geom_lines"]
    ]
    origin = min(
        (line[0]["x"], line[0]["y"])
        for street in streets
        for line in street["geom_lines"]
    )
    listings = [
        ("1819_streets", "ODD01", " 2A\t"),
        ("1819_medians", "ODD01", "9z"),
        ("1920_streets", "ODD01", None),
        ("1920_streets", "ODD01", ""),
        ("1819_streets", "ODD04", "5e"),
        ("1819_streets", "odd04", "5e"),
        ("1819_streets", "ODD02", "1"),
        ("1819_Streets", "ODD05", "3c"),
        ("1718_streets", "BAD01", "1"),
    ]
    rows_by_table = {
        "tree_inventory": _make_tree_rows(base_tree, streets),
        "tree_updates": _make_update_rows(base_tree),
        "species_attributes": _species(),
        "heritage_trees": [
            {"tree_id": tree_id, "heritage_text": text}
            for tree_id in (7, -5, 1022, None, 3)
            for text in ("old", "")
        ],
        "planting_segments": _make_planting_rows(origin),
        "pruning_segments": [
            {"source_layer": f"pruning{layer}", "segment": segment, "cycle_no": cycle}
            for layer, segment, cycle in listings
        ],
        "pruning_zones": _zones(origin),
        "city_features": _make_city_feature_rows(base_tree),
        "media_pages": _pages(),
        "media_images": _images(),
        "export_files": _make_export_rows(base_tree),
        "layer_files": _make_layer_file_rows(origin),
        "release_layer_files": _make_layer_file_rows(origin),
        "record_files": [
            {
                "file_path": "records/odd.json",
                "landed_at": START_TIME,
                "file_text": text,
            }
            for text in (
                '[{"eol_id": "900", "more": {"a": 1, "a": 2}}, {"eol_id": 901.0}, {}]',
                "[1]",
                None,
            )
        ],
        "species_ratings": [{"botanical_name": None, "rating_group": 1}],
    }
    for name, rows in rows_by_table.items():
        table = read_source_table(name)
        keyed_rows = [
            {table.column_names[0]: 10**12 + 3 * i, **row} for i, row in enumerate(rows)
        ]
        redelivered_rows = keyed_rows[::4] if name == "tree_updates" else []
        edge_case_table = pa.Table.from_pylist(
            keyed_rows + redelivered_rows, table.schema
        )
        pq.write_table(
            pa.concat_tables([edge_case_table, table]), output_dir / f"{name}.parquet"
        )
