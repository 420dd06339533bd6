"""Builders for small synthetic test inputs: DataFrames, geometries, CSV text, shapefiles and PNG images."""

import csv
import io
import struct
import zlib
from collections.abc import Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arborline.schemas import INVENTORY, Table
from arborline.scratch import checkpoint_eagerly

GeometryPart = Sequence[tuple[float, float]]


def rows_frame(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: str
) -> DataFrame:
    """Create a checkpointed DataFrame, so Spark runs generated code on the rows instead of constant-folding them."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return checkpoint_eagerly(
        spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
        ).coalesce(1)
    )


def make_table_df(spark: SparkSession, table: Table, *rows: dict) -> DataFrame:
    """Create an input table DataFrame. The first column defaults to the row number, and all others to null."""
    return rows_frame(
        spark,
        [
            {table.columns[0]: row_number, **row}
            for row_number, row in enumerate(rows, 1)
        ],
        table.ddl,
    )


def geometry(
    *parts: GeometryPart, origin: tuple[float, float] = (0.0, 0.0)
) -> list[list[dict]]:
    return [
        [{"x": origin[0] + x, "y": origin[1] + y} for x, y in part] for part in parts
    ]


def make_square_ring(x: float, y: float, side: float) -> list[tuple[float, float]]:
    """Return a square as a closed, clockwise ring."""
    return [(x, y), (x, y + side), (x + side, y + side), (x + side, y), (x, y)]


def make_csv_text(
    headers: Sequence[str], records: Iterable[Sequence], **dialect
) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **{"lineterminator": "\n", **dialect}).writerows(
        [headers, *records]
    )
    return buffer.getvalue()


def make_table_csv(rows: Iterable[dict], table: Table = INVENTORY, **dialect) -> str:
    """Serialize rows as CSV with the table's standard headers."""
    return make_csv_text(
        list(table.headers.values()),
        [list(map(row.get, table.headers)) for row in rows],
        **dialect,
    )


def write_directory(directory: Path, files: dict[str, str | bytes]) -> Path:
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return directory


def read_directory(directory: str | Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(directory)): path.read_bytes()
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def make_shp_bytes(
    shape_type: int, shapes: Sequence[Sequence[GeometryPart] | None]
) -> bytes:
    """Build a .shp file. The extra values of Z and M shape types are zero-filled."""
    records = b""
    for record_number, parts in enumerate(shapes, 1):
        vertices = [vertex for part in parts or [] for vertex in part]
        body = struct.pack("<i", shape_type if parts else 0)
        if parts and shape_type % 10 != 1:
            part_offsets = np.cumsum([0, *map(len, parts[:-1])])
            body += bytes(32) + struct.pack(
                f"<{2 + len(parts)}i", len(parts), len(vertices), *part_offsets
            )
        body += b"".join(struct.pack("<2d", *vertex) for vertex in vertices)
        body += bytes(16 + 8 * len(vertices)) if parts and shape_type > 10 else b""
        records += struct.pack(">2i", record_number, len(body) // 2) + body
    return (
        struct.pack(">i20xi", 9994, 50 + len(records) // 2)
        + struct.pack("<2i64x", 1000, shape_type)
        + records
    )


def make_shx_bytes(shp: bytes) -> bytes:
    """Build the .shx index of a .shp file: each record's offset and length, in 16-bit words."""
    entries, offset = b"", 100
    while offset < len(shp):
        (n_words,) = struct.unpack_from(">i", shp, offset + 4)
        entries += struct.pack(">2i", offset // 2, n_words)
        offset += 8 + 2 * n_words
    return shp[:24] + struct.pack(">i", 50 + len(entries) // 2) + shp[28:100] + entries


def make_dbf_bytes(
    fields: Sequence[str], records: Sequence[Sequence], deleted: Sequence[int] = ()
) -> bytes:
    """Build a .dbf file with 60-byte fields and right-aligned numbers. ``deleted`` lists 1-based record numbers."""
    width = 60

    def encode_field(value: object) -> bytes:
        encoded = b"" if value is None else str(value).encode()
        return encoded.ljust(width) if isinstance(value, str) else encoded.rjust(width)

    header = struct.pack(
        "<B3xIHH20x", 3, len(records), 33 + 32 * len(fields), 1 + width * len(fields)
    )
    field_types = {name: b"N" if name in ("YEAR", "Id") else b"C" for name in fields}
    header += (
        b"".join(
            struct.pack("<11sc4xB15x", name.encode(), field_type, width)
            for name, field_type in field_types.items()
        )
        + b"\r"
    )
    rows = [
        (b"*" if number in deleted else b" ") + b"".join(map(encode_field, row))
        for number, row in enumerate(records, 1)
    ]
    return header + b"".join(rows) + b"\x1a"


def make_png_bytes(
    pixels: np.ndarray,
    filters: Sequence[int] = (0,),
    depth: int = 8,
    interlace: int = 0,
) -> bytes:
    """Encode a (height, width, channels) array as a PNG, cycling through the given scanline filters."""
    height, width, channels = pixels.shape
    padded = np.pad(pixels.astype(int), ((1, 0), (1, 0), (0, 0)))
    left = padded[1:, :-1]
    above = padded[:-1, 1:]
    upper_left = padded[:-1, :-1]
    dist_left = abs(above - upper_left)
    dist_above = abs(left - upper_left)
    dist_upper_left = abs(left + above - 2 * upper_left)
    paeth = np.where(
        (dist_left <= dist_above) & (dist_left <= dist_upper_left),
        left,
        np.where(dist_above <= dist_upper_left, above, upper_left),
    )
    predictors = [0 * left, left, above, (left + above) // 2, paeth]
    filter_types = [filters[row % len(filters)] for row in range(height)]
    scanlines = [
        bytes([filter_type])
        + (pixels[row] - predictors[filter_type][row]).astype(np.uint8).tobytes()
        for row, filter_type in enumerate(filter_types)
    ]
    compressed = zlib.compress(b"".join(scanlines))
    header = struct.pack(
        ">IIBBBBB", width, height, depth, {1: 0, 3: 2, 4: 6}[channels], 0, 0, interlace
    )
    chunks = [
        b"IHDR" + header,
        b"tEXtnote\0made up",
        b"IDAT" + compressed[:5],
        b"IDAT" + compressed[5:],
        b"IEND",
    ]
    framed_chunks = [
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed_chunks)


def make_random_pixels(height: int, width: int, channels: int = 3) -> np.ndarray:
    return np.random.default_rng(height * width).integers(
        0, 256, (height, width, channels), np.uint8
    )
