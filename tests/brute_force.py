"""Brute-force reference implementations of queries that SQL cannot express. Each takes a data directory and returns rows."""

import csv
import io
import itertools
import json
import math
import re
import struct
import sys
import zlib
from collections import Counter
from collections.abc import Hashable, Iterable
from fractions import Fraction
from operator import itemgetter

import numpy as np
from arborline.plans.ingest.exports import (
    HERITAGE_EXPORTS,
    INVENTORY_EXPORTS,
    ExportSpec,
)
from arborline.plans.release.site import MAP_FIELDS
from arborline.plans.spatial.schedules import SCHEDULE_FIELDS
from tests.comparing import (
    Rows,
    group_rows_by,
    only,
    run_reference_sql,
    read_table_rows,
    without,
)

ARRIVAL_SORT_KEY = itemgetter("landed_at", "file_id", "record_no")


def _cast_value(text: str | None, sql_type: str) -> str | int | float | None:
    if not text or sql_type == "string":
        return text or None
    if sql_type == "double":
        return (
            float(text)
            if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
            else None
        )
    limit = 2**63 if sql_type == "bigint" else 2**31
    return (
        int(text)
        if re.fullmatch(r"[+-]?[0-9]+", text) and -limit <= int(text) < limit
        else None
    )


def _read_landed_files(
    data_dir: str, folder: str, extension: str, table: str = "export_files"
) -> Rows:
    files = read_table_rows(data_dir, table)
    return [
        file
        for file in files
        if file["file_path"].startswith(folder + "/")
        and file["file_path"].endswith(extension)
    ]


def _parse_csv_rows(file: dict) -> list[list[str]]:
    csv.field_size_limit(sys.maxsize)
    text = (file["file_text"] or "").encode().decode("utf-8-sig")
    return [cells for cells in csv.reader(io.StringIO(text, newline="")) if cells] or [
        []
    ]


def _read_csv_records(data_dir: str, spec: ExportSpec) -> Rows:
    records = []
    for file in _read_landed_files(data_dir, spec.folder, ".csv"):
        header, *lines = _parse_csv_rows(file)
        has_required_headers = all(
            spec.table.headers[column] in header for column in spec.required
        )
        for record_no, cells in enumerate(lines if has_required_headers else [], 1):
            record = {
                "file_id": file["file_id"],
                "landed_at": file["landed_at"],
                "record_no": record_no,
            }
            for column, header_name in spec.table.headers.items():
                cell = dict(zip(header[::-1], cells[::-1])).get(header_name, "")
                sql_type = spec.table.types[column]
                record[column] = _cast_value(
                    cell if sql_type == "string" else cell.strip(), sql_type
                )
            if len(cells) == len(header) and record["tree_id"] is not None:
                records.append(record)
    return sorted(records, key=ARRIVAL_SORT_KEY)


def _add_row_numbers(rows: Rows) -> Rows:
    return [{**row, "row_no": row_no} for row_no, row in enumerate(rows)]


def export_header_check(data_dir: str) -> Rows:
    headers = INVENTORY_EXPORTS.table.headers
    return [
        {
            "file_id": file["file_id"],
            "file_path": file["file_path"],
            "missing_headers": sorted(set(headers.values()) - actual_headers),
            "extra_headers": sorted(actual_headers - set(headers.values())),
            "accepted": all(
                headers[column] in actual_headers
                for column in INVENTORY_EXPORTS.required
            ),
        }
        for file in _read_landed_files(data_dir, "inventory", ".csv")
        for actual_headers in [set(_parse_csv_rows(file)[0])]
    ]


def inventory_csv_ingest(data_dir: str) -> Rows:
    return without(_read_csv_records(data_dir, INVENTORY_EXPORTS), "landed_at")


def heritage_csv_ingest(data_dir: str) -> Rows:
    return without(_read_csv_records(data_dir, HERITAGE_EXPORTS), "landed_at")


def stream_export_ingest(data_dir: str) -> Rows:
    records_per_tree = group_rows_by(
        _read_csv_records(data_dir, INVENTORY_EXPORTS), "tree_id"
    ).values()
    columns = [
        "tree_id",
        "landed_at",
        "file_id",
        "record_no",
        "species_id",
        "name_botanical",
        "latitude",
        "longitude",
    ]
    return only(
        [{**records[-1], "n_records": len(records)} for records in records_per_tree],
        *columns,
        "n_records",
    )


def _read_stage_records(
    data_dir: str, folder: str = "stage", table: str = "export_files"
) -> Rows:
    records = []
    for file in _read_landed_files(data_dir, folder, ".json", table):
        try:
            objects = json.loads(file["file_text"] or "")
        except ValueError:
            continue
        if not isinstance(objects, list) or not all(
            isinstance(item, dict) for item in objects
        ):
            continue
        for record_no, item in enumerate(objects, 1):
            record = {
                "file_id": file["file_id"],
                "landed_at": file["landed_at"],
                "record_no": record_no,
            }
            for name, sql_type in {
                **MAP_FIELDS,
                "location_description": "string",
                "eol_id": "bigint",
            }.items():
                value = item.get(name)
                if sql_type in ("bigint", "double"):
                    record[name] = _cast_value(str(value), sql_type)
                else:
                    record[name] = (
                        value
                        if isinstance(value, str if sql_type == "string" else bool)
                        else None
                    )
            records.append(
                {**record, "absent_fields": sorted(MAP_FIELDS.keys() - item.keys())}
            )
    return sorted(records, key=ARRIVAL_SORT_KEY)


def split_stage_files(data_dir: str) -> Rows:
    records = _read_stage_records(data_dir)
    latest_by_tree = {
        record["tree_id"]: record for record in records if record["tree_id"] is not None
    }
    flagged_records = [
        {**record, "is_document": latest_by_tree.get(record["tree_id"]) is record}
        for record in records
    ]
    return without(flagged_records, "landed_at", "location_description", "eol_id")


def _unpack_from_stream(stream: io.BytesIO, fmt: str) -> tuple:
    return struct.unpack(fmt, stream.read(struct.calcsize(fmt)))


def parse_layer_records(shp: io.BytesIO, dbf: io.BytesIO) -> Rows:
    n_records, header_size, _ = _unpack_from_stream(dbf, "<4xIHH20x")
    field_widths = {
        name.rstrip(b"\0").decode(): width
        for name, width in (
            _unpack_from_stream(dbf, "11s5xB15x") for _ in range(header_size // 32 - 1)
        )
    }
    dbf.seek(header_size)
    (file_length_words,) = _unpack_from_stream(shp, ">24xi72x")
    features = []
    for record_no in range(1, n_records + 1):
        record = io.BytesIO(
            *_unpack_from_stream(shp, f"{2 * _unpack_from_stream(shp, '>2i')[1]}s")
        )
        shape_type = {0: None, 1: "Point", 3: "PolyLine", 5: "Polygon"}[
            _unpack_from_stream(record, "<i")[0] % 10
        ]
        n_parts, n_points = (
            _unpack_from_stream(record, "<32x2i")
            if shape_type in ("PolyLine", "Polygon")
            else (0, int(shape_type == "Point"))
        )
        part_offsets = [*(_unpack_from_stream(record, f"<{n_parts}i") or [0]), n_points]
        shape = [
            [dict(zip("xy", _unpack_from_stream(record, "<2d"))) for _ in range(*span)]
            for span in itertools.pairwise(part_offsets)
        ]
        (deletion_flag,) = _unpack_from_stream(dbf, "c")
        attributes = {
            name: _unpack_from_stream(dbf, f"{width}s")[0].decode().rstrip(" ")
            for name, width in field_widths.items()
        }
        feature = {
            "record_no": record_no,
            "shape_type": shape_type,
            "geometry": shape_type and shape,
            "segment": attributes.get("SEGMENT") or None,
            "full_name": attributes.get("FULLNAME") or None,
            "replace_species": attributes.get("REPLACE") or None,
            "plant_year": _cast_value(attributes.get("YEAR", "").strip(), "double"),
            "zone_id": _cast_value(attributes.get("Id", "").strip(), "bigint"),
        }
        features += [] if deletion_flag == b"*" else [feature]
    return features if shp.tell() == 2 * file_length_words else []


def shapefile_ingest(data_dir: str, table: str = "layer_files") -> Rows:
    files = {
        row["file_path"]: row["file_bytes"] for row in read_table_rows(data_dir, table)
    }
    rows = []
    for layer in (path[:-4] for path in files if path.endswith(".shp")):
        try:
            features = parse_layer_records(
                io.BytesIO(files[layer + ".shp"]), io.BytesIO(files.get(layer + ".dbf"))
            )
        except struct.error:
            continue
        rows += [{"layer_path": layer, **feature} for feature in features]
    return rows


def layer_reprojection(data_dir: str) -> Rows:
    """Reproject geometries to longitude/latitude. Only supports layers that declare the State Plane CRS or no CRS."""
    non_empty_paths = {
        row["file_path"]
        for row in read_table_rows(data_dir, "layer_files")
        if row["file_bytes"]
    }
    shapes = shapefile_ingest(data_dir)
    vertices = [
        vertex
        for shape in shapes
        for part in shape["geometry"] or []
        for vertex in part
    ]
    stub_segments = [
        {
            "layer": "street",
            "segment": "",
            "geom_type": "LineString",
            "geom_lines": [[v, v]],
        }
        for v in vertices
    ]
    lon_lat_by_xy = {
        (row["x"], row["y"]): {"x": row["longitude"], "y": row["latitude"]}
        for row in run_reference_sql(
            data_dir, "vertex_degrees", planting_segments=stub_segments
        )
    }
    rows = only(shapes, "layer_path", "record_no", "geometry")
    for row in rows:
        parts = [
            [lon_lat_by_xy.get((vertex["x"], vertex["y"])) for vertex in part]
            for part in row["geometry"] or []
        ]
        row["crs_kind"] = (
            "lambert" if row["layer_path"] + ".prj" in non_empty_paths else "assumed"
        )
        row["geometry"] = parts if parts and all(map(all, parts)) else None
    return rows


def vacant_sites_by_zone(data_dir: str) -> Rows:
    layer_suffixes = ("/vacant_sites_streets", "/vacant_sites_medians")
    sites = [
        row
        for row in shapefile_ingest(data_dir)
        if row["shape_type"] == "Point" and row["layer_path"].endswith(layer_suffixes)
    ]
    stub_segments = [
        {
            "layer": "street",
            "segment": "",
            "geom_type": "LineString",
            "geom_lines": [site["geometry"][0] * 2],
        }
        for site in sites
    ]
    lon_lat_by_xy = {
        (row["x"], row["y"]): row
        for row in run_reference_sql(
            data_dir, "vertex_degrees", planting_segments=stub_segments
        )
    }
    stub_trees = _add_row_numbers(
        [
            lon_lat_by_xy.get(tuple(site["geometry"][0][0].values()), {})
            for site in sites
        ]
    )
    for row_no, rows in group_rows_by(
        run_reference_sql(data_dir, "tree_zone_join", tree_inventory=stub_trees),
        "row_no",
    ).items():
        sites[row_no]["zone"] = min(
            (row["pruning_zone"] for row in rows if row["pruning_zone"] is not None),
            default=None,
        )
    return [
        {
            "pruning_zone": zone,
            "n_street_sites": sum(
                site["layer_path"].endswith(layer_suffixes[0]) for site in zone_sites
            ),
            "n_median_sites": sum(
                site["layer_path"].endswith(layer_suffixes[1]) for site in zone_sites
            ),
            "n_segments": len({site["segment"] for site in zone_sites} - {None}),
        }
        for zone, zone_sites in group_rows_by(sites, "zone").items()
    ]


def read_png_size(image: bytes | None) -> tuple[int, int] | None:
    """Return the width and height of a valid, non-interlaced 8-bit greyscale or RGB PNG, or None otherwise."""
    stream, chunks = io.BytesIO(image), {}
    try:
        is_valid = _unpack_from_stream(stream, "8s") == (b"\x89PNG\r\n\x1a\n",)
        while b"IEND" not in chunks:
            size, kind = _unpack_from_stream(stream, ">I4s")
            body, checksum = _unpack_from_stream(stream, f">{size}sI")
            chunks[kind] = chunks.get(kind, b"") + body
            is_valid &= checksum == zlib.crc32(kind + body)
        width, height, *kind = struct.unpack(">IIBB2xB", chunks[b"IHDR"])
        channels = {(8, 0, 0): 1, (8, 2, 0): 3}[tuple(kind)]
        return (
            (width, height)
            if is_valid
            and len(zlib.decompress(chunks[b"IDAT"])) == height * (1 + width * channels)
            else None
        )
    except (struct.error, zlib.error, KeyError):
        return None


def image_thumbnails(data_dir: str) -> Rows:
    """Return each image's status and its original and thumbnail dimensions. File names are omitted."""
    rows = []
    for image in read_table_rows(data_dir, "media_images"):
        size = (
            read_png_size(image["image_bytes"]) if image["http_status"] == 200 else None
        )
        dimensions = (
            [*size, *(max(1, int(side * 1024 / max(size) + 0.5)) for side in size)]
            if size
            else [None] * 4
        )
        status = (
            "ok"
            if size
            else "unreadable" if image["http_status"] == 200 else "not_fetched"
        )
        rows.append(
            {
                "image_url": image["image_url"],
                "status": status,
                **dict(zip(["width", "height", "new_width", "new_height"], dimensions)),
            }
        )
    return rows


def schedule_differences(before: Rows, after: Rows) -> Rows:
    columns = ["row_no", "tree_id", *SCHEDULE_FIELDS]
    before_counts, after_counts = (
        Counter(map(itemgetter(*columns), rows)) for rows in (before, after)
    )
    changed_keys = [
        key
        for key in before_counts | after_counts
        if before_counts[key] != after_counts[key]
    ]
    return [
        {
            **dict(zip(columns, key)),
            "n_before": before_counts[key],
            "n_after": after_counts[key],
        }
        for key in changed_keys
    ]


def to_document(record: dict) -> dict:
    (published_fields,) = without([record], "row_no", "update_id")
    return {
        name: None if isinstance(value, float) and not math.isfinite(value) else value
        for name, value in published_fields.items()
    }


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def species_name_suggestions(data_dir: str) -> Rows:
    def normalize(name: str) -> str:
        return " ".join(name.lower().split())

    known_names = {
        row["botanical_name"]: normalize(row["botanical_name"] or "")
        for row in read_table_rows(data_dir, "species_attributes")
    }
    rows = []
    for name, n_rows in Counter(
        row["name_botanical"] for row in read_table_rows(data_dir, "tree_inventory")
    ).items():
        if name and name not in known_names:
            char_counts = Counter(normalize(name))
            candidates = [
                (normalized, known_name)
                for known_name, normalized in known_names.items()
                if normalized and (char_counts - Counter(normalized)).total() <= 2
            ]
            matches = [
                (distance, known_name)
                for normalized, known_name in candidates
                if (distance := edit_distance(normalize(name), normalized)) <= 2
            ]
            distance, suggestion = min(matches, default=(None, None))
            rows.append(
                {
                    "name_botanical": name,
                    "n_rows": n_rows,
                    "suggestion": suggestion,
                    "distance": distance,
                }
            )
    return rows


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for edge in edges:
        smaller, larger = sorted((components[node] for node in edge), key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def load_streets(data_dir: str) -> Rows:
    streets = [
        row
        for row in run_reference_sql(data_dir, "line_features")
        if row["layer"] == "street"
    ]
    for street in streets:
        lines = [
            [(vertex["x"], vertex["y"]) for vertex in line]
            for line in street["geom_lines"]
        ]
        street["ends"] = lines[0][0], lines[-1][-1]
        street["length"] = sum(
            math.dist(*edge) for line in lines for edge in itertools.pairwise(line)
        )
    return streets


def _edges(parts: list[list[dict]], numeric_type: type = float) -> list[tuple]:
    return [
        tuple(map(numeric_type, (a["x"], a["y"], b["x"], b["y"])))
        for part in parts
        for a, b in itertools.pairwise(part)
    ]


def street_planting_gaps(
    data_dir: str, within_ft: float = 50, longer_than_ft: float = 80
) -> Rows:
    standing_row_nos = {
        row["row_no"] for row in run_reference_sql(data_dir, "standing_trees")
    }
    tree_positions = {
        row["id"]: complex(row["x"], row["y"])
        for row in run_reference_sql(data_dir, "tree_feet")
    }
    trees_by_feature = group_rows_by(
        (
            row
            for row in run_reference_sql(data_dir, "nearest_segment")
            if row["row_no"] in standing_row_nos
        ),
        "feature_no",
    )
    streets = sorted(load_streets(data_dir), key=itemgetter("feature_no"), reverse=True)
    rows = []
    for street in {repr(street["geom_lines"]): street for street in streets}.values():
        split_offsets = [0, street["length"]]
        for tree in (
            tree
            for tree in trees_by_feature[street["feature_no"]]
            if tree["distance_ft"] <= within_ft
        ):
            edge_offset, projections = 0, []
            for x1, y1, x2, y2 in _edges(street["geom_lines"]):
                tree_vector = tree_positions[tree["row_no"]] - complex(x1, y1)
                edge_vector = complex(x2 - x1, y2 - y1)
                fraction = (
                    min(max((tree_vector / edge_vector).real, 0), 1)
                    if edge_vector
                    else 0
                )
                projections.append(
                    (
                        round(abs(tree_vector - fraction * edge_vector), 9),
                        edge_offset + fraction * abs(edge_vector),
                    )
                )
                edge_offset += abs(edge_vector)
            split_offsets.append(min(projections)[1])
        gaps = [
            (start, end)
            for start, end in itertools.pairwise(sorted(map(float, split_offsets)))
            if end - start > longer_than_ft
        ]
        (street_keys,) = only([street], "feature_no", "segment")
        rows += [
            {
                **street_keys,
                "gap_no": gap_no,
                "from_ft": start,
                "to_ft": end,
                "gap_ft": end - start,
            }
            for gap_no, (start, end) in enumerate(gaps, 1)
        ]
    return rows


def compute_length_inside(
    edge: tuple[Fraction, ...], boundary: list[tuple[Fraction, ...]]
) -> float:
    """Return the length of ``edge`` strictly inside ``boundary``, finding crossings and collinear overlaps in exact arithmetic."""
    x1, y1, x2, y2 = edge
    dx, dy, crossings, collinear_spans = x2 - x1, y2 - y1, [], []
    for ax, ay, bx, by in boundary if dx or dy else []:
        a_side = dx * (ay - y1) - dy * (ax - x1)
        b_side = dx * (by - y1) - dy * (bx - x1)
        if (a_side > 0) != (b_side > 0) or a_side == b_side == 0:
            a, b = (
                (dx * (x - x1) + dy * (y - y1)) / (dx * dx + dy * dy)
                for x, y in ((ax, ay), (bx, by))
            )
            crossings += (
                [a + (b - a) * a_side / (a_side - b_side)] if a_side != b_side else []
            )
            collinear_spans += [sorted([a, b])] if a_side == b_side else []
    split_points = sorted(
        {0, 1, *(t for t in itertools.chain(crossings, *collinear_spans) if 0 < t < 1)}
    )
    inside_fraction = sum(
        end - start
        for start, end in itertools.pairwise(split_points)
        if sum(t <= start for t in crossings) % 2
        and not any(a <= start and end <= b for a, b in collinear_spans)
    )
    return float(inside_fraction) * math.hypot(dx, dy)


def zone_street_lengths(data_dir: str) -> Rows:
    scheduled_segments = {
        row["segment"] for row in run_reference_sql(data_dir, "pruning_listings")
    }
    lines = {
        (row["layer"], row["segment"], tuple(_edges(row["geom_lines"])))
        for row in run_reference_sql(data_dir, "line_features")
    }
    rows = []
    for zone in run_reference_sql(data_dir, "sound_zones"):
        boundary, vertices = _edges(zone["geom_rings"], Fraction), np.reshape(
            _edges(zone["geom_rings"]), (-1, 2)
        )
        bbox_min = vertices.min(axis=0)
        bbox_max = vertices.max(axis=0)
        lengths_ft = dict.fromkeys(["street", "median", "unscheduled"], 0.0)
        for layer, segment, edges in lines:
            endpoints = np.reshape(edges, (-1, 2, 2))
            candidate_edges = itertools.compress(
                edges,
                (
                    (endpoints.max(axis=1) >= bbox_min)
                    & (endpoints.min(axis=1) <= bbox_max)
                ).all(axis=1),
            )
            length = sum(
                compute_length_inside(tuple(map(Fraction, edge)), boundary)
                for edge in candidate_edges
            )
            lengths_ft[layer] += length
            lengths_ft["unscheduled"] += length * (segment not in scheduled_segments)
        rows.append(
            {
                **only([zone], "feature_no", "zone_id")[0],
                **{f"{category}_ft": lengths_ft[category] for category in lengths_ft},
            }
        )
    return rows


def _group_touching_streets(streets: Rows, id_column: str) -> dict[Hashable, set]:
    streets_by_endpoint = group_rows_by(
        [
            {"end": end, "name": street[id_column]}
            for street in streets
            for end in street["ends"]
        ],
        "end",
    )
    edges = [
        (rows[0]["name"], row["name"])
        for rows in streets_by_endpoint.values()
        for row in rows
    ]
    return find_connected_components([street[id_column] for street in streets], edges)


def street_network_components(data_dir: str) -> Rows:
    streets = {street["feature_no"]: street for street in load_streets(data_dir)}
    return [
        {
            "feature_no": feature_no,
            "segment": streets[feature_no]["segment"],
            "network_id": min(network),
            "n_features": len(network),
            "length_ft": sum(streets[member]["length"] for member in network),
        }
        for feature_no, network in _group_touching_streets(
            list(streets.values()), "feature_no"
        ).items()
    ]


def _load_street_trees(data_dir: str) -> Rows:
    standing_row_nos = {
        row["row_no"] for row in run_reference_sql(data_dir, "standing_trees")
    }
    return [
        row
        for row in run_reference_sql(data_dir, "tree_segment_match")
        if row["row_no"] in standing_row_nos and row["layer"] == "street"
    ]


def pruning_work_blocks(data_dir: str) -> Rows:
    streets = load_streets(data_dir)
    tree_counts = Counter(tree["segment"] for tree in _load_street_trees(data_dir))
    rows = []
    for year, listings in group_rows_by(
        run_reference_sql(data_dir, "pruning_listings"), "fiscal_year"
    ).items():
        scheduled_segments = {listing["segment"] for listing in listings}
        for segment, block in _group_touching_streets(
            [street for street in streets if street["segment"] in scheduled_segments],
            "segment",
        ).items():
            totals = {
                "block_id": min(block),
                "n_segments": len(block),
                "n_trees": sum(tree_counts[member] for member in block),
            }
            rows.append({"fiscal_year": year, "segment": segment, **totals})
    return rows


def relax(edges: Iterable[tuple], sources: Iterable[Hashable]) -> dict[Hashable, float]:
    """Return shortest distances from ``sources`` over undirected (node, node, length) edges using Bellman-Ford."""
    directed_edges = [
        edge for a, b, length in edges for edge in ((a, b, length), (b, a, length))
    ]
    distances = dict.fromkeys(sources, 0.0)
    prev_distances = None
    while distances != prev_distances:
        prev_distances = dict(distances)
        for start, end, length in directed_edges:
            if start in distances:
                distances[end] = min(
                    distances.get(end, math.inf), distances[start] + length
                )
    return distances


def heritage_walking_distance(data_dir: str) -> Rows:
    streets = load_streets(data_dir)
    heritage_ids = {
        row["tree_id"] for row in read_table_rows(data_dir, "heritage_trees")
    }
    heritage_segments = {
        tree["segment"]
        for tree in _load_street_trees(data_dir)
        if tree["tree_id"] in heritage_ids
    }
    sources = [
        end
        for street in streets
        if street["segment"] in heritage_segments
        for end in street["ends"]
    ]
    distances = relax(
        [(*street["ends"], street["length"]) for street in streets], sources
    )
    for street in streets:
        street["distance_ft"] = min(
            (distances[end] for end in street["ends"] if end in distances), default=None
        )
    return only(streets, "feature_no", "segment", "distance_ft")


def compute_distances_m(point: dict, positions: np.ndarray) -> np.ndarray:
    """Return the haversine distance in metres from ``point`` to each (latitude, longitude) row of ``positions``."""
    dlat, dlon = np.radians(positions - [point["latitude"], point["longitude"]]).T
    cos_lat_product = math.cos(math.radians(point["latitude"])) * np.cos(
        np.radians(positions[:, 0])
    )
    return (
        2
        * 6371008.8
        * np.arcsin(
            np.sqrt(
                np.minimum(
                    np.sin(dlat / 2) ** 2 + cos_lat_product * np.sin(dlon / 2) ** 2, 1
                )
            )
        )
    )


def find_neighbourhoods(points: Rows, radius: float) -> list[list[int]]:
    """For each point, return the indices of all points within ``radius`` metres, including itself."""
    positions = np.array([[point["latitude"], point["longitude"]] for point in points])
    return [
        np.flatnonzero(compute_distances_m(point, positions) <= radius).tolist()
        for point in points
    ]


def dbscan(
    points: Rows, id_column: str, radius: float, min_points: int
) -> list[tuple[bool, int | None]]:
    """Return (is_core, cluster_id) for each point, where the ID is the lowest ``id_column`` among the cluster's core points."""
    neighbourhoods = find_neighbourhoods(points, radius)
    core_indices = {
        index
        for index, neighbours in enumerate(neighbourhoods)
        if len(neighbours) >= min_points
    }
    clusters = find_connected_components(
        core_indices,
        (
            (index, neighbour)
            for index in core_indices
            for neighbour in neighbourhoods[index]
            if neighbour in core_indices
        ),
    )
    cluster_ids = {
        index: min(points[member][id_column] for member in members)
        for index, members in clusters.items()
    }
    return [
        (
            index in core_indices,
            min(
                (
                    cluster_ids[neighbour]
                    for neighbour in neighbourhoods[index]
                    if neighbour in core_indices
                ),
                default=None,
            ),
        )
        for index in range(len(neighbourhoods))
    ]


def tree_groves(data_dir: str) -> Rows:
    mapped_row_nos = {
        row["source_no"]
        for row in run_reference_sql(data_dir, "regional_map_index")
        if row["source"] == "inventory"
    }
    trees = [
        row
        for row in run_reference_sql(data_dir, "standing_trees")
        if row["row_no"] in mapped_row_nos
    ]
    assignments = dbscan(trees, "tree_id", 10, 5)
    grove_sizes = Counter(
        grove_id for _, grove_id in assignments if grove_id is not None
    )
    return [
        {
            "tree_id": tree["tree_id"],
            "is_core": is_core,
            "grove_id": grove_id,
            "grove_size": grove_sizes.get(grove_id),
        }
        for tree, (is_core, grove_id) in zip(trees, assignments)
    ]


def regional_tree_entities(data_dir: str) -> Rows:
    records = run_reference_sql(data_dir, "regional_map_index")
    records.sort(
        key=lambda record: (record["source"] != "inventory", record["source_no"])
    )
    names = [(record["name_common"] or "").strip().lower() for record in records]
    matched_pairs = [
        (a, b)
        for a, neighbours in enumerate(find_neighbourhoods(records, 2))
        for b in neighbours
        if names[a] == names[b] != ""
    ]
    return [
        {
            **only([records[index]], "source", "source_no")[0],
            "entity_source": records[min(entity)]["source"],
            "entity_no": records[min(entity)]["source_no"],
            "n_records": len(entity),
            "n_sources": len({records[member]["source"] for member in entity}),
        }
        for index, entity in find_connected_components(
            range(len(records)), matched_pairs
        ).items()
    ]
