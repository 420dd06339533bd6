"""Positions and distances on a spherical Earth."""

from arborline.functions.sql import literal

EARTH_RADIUS_M = 6371008.8


def is_valid_position(latitude: str = "latitude", longitude: str = "longitude") -> str:
    """Check that both coordinates are non-null and in range. Never null."""
    return f"coalesce(abs({latitude}) < 90 AND abs({longitude}) < 180, false)"


def is_known_position(latitude: str = "latitude", longitude: str = "longitude") -> str:
    """Check that a position is valid and not (0, 0), the sources' placeholder for unknown locations. Never null."""
    return f"({is_valid_position(latitude, longitude)} AND NOT ({latitude} = 0 AND {longitude} = 0))"


def haversine_distance_m(
    latitude_a: str, longitude_a: str, latitude_b: str, longitude_b: str
) -> str:
    """Compute the great-circle distance in metres between two valid positions, using the haversine formula."""
    lat_term = f"pow(sin(radians({latitude_b} - {latitude_a}) / 2), 2)"
    lon_term = f"pow(sin(radians({longitude_b} - {longitude_a}) / 2), 2)"
    haversine = f"{lat_term} + cos(radians({latitude_a})) * cos(radians({latitude_b})) * {lon_term}"
    return f"({literal(2 * EARTH_RADIUS_M)} * asin(sqrt(least({haversine}, 1))))"


def cartesian_columns(
    latitude: str = "latitude", longitude: str = "longitude"
) -> list[str]:
    """Return Earth-centred ``x``, ``y`` and ``z`` columns in metres, continuous across the poles and antimeridian."""
    radius = literal(EARTH_RADIUS_M)
    return [
        f"{radius} * cos(radians({latitude})) * cos(radians({longitude})) AS x",
        f"{radius} * cos(radians({latitude})) * sin(radians({longitude})) AS y",
        f"{radius} * sin(radians({latitude})) AS z",
    ]


def mercator_tile_x(longitude: str, zoom: int) -> str:
    return f"CAST(floor(({longitude} + 180) / 360 * {2**zoom}) AS int)"


def mercator_tile_y(latitude: str, zoom: int) -> str:
    return f"CAST(floor((1 - asinh(tan(radians({latitude}))) / pi()) / 2 * {2**zoom}) AS int)"
