"""Forward and inverse Lambert conformal conic projection for the map layers.

The formulas follow Snyder, "Map Projections: A Working Manual" (USGS Professional Paper 1395).
Latitude is computed with the series in Karney, "On auxiliary latitudes" (2023), which reaches double precision
without iterating. No datum shift is applied.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from arborline.functions.sql import literal, literals

US_FOOT_M = 1200 / 3937
# Standard parallels closer than this are treated as one, since rounding error would dominate their differences.
_TANGENT_DEGREES = 1e-4

# Conformal to geographic latitude: row k holds the coefficients of sin(2k * latitude)
# for powers k to 6 of the third flattening.
_LATITUDE_SERIES = (
    (2, -2 / 3, -2, 116 / 45, 26 / 45, -2854 / 675),
    (7 / 3, -8 / 5, -227 / 45, 2704 / 315, 2323 / 945),
    (56 / 15, -136 / 35, -1262 / 105, 73814 / 2835),
    (4279 / 630, -332 / 35, -399572 / 14175),
    (4174 / 315, -144838 / 6237),
)


class LambertConic:
    """A Lambert conformal conic projection with two standard parallels, which may be equal.

    Angles are in degrees and lengths in units of ``unit_m`` metres. Methods return SQL expressions, which depend
    on the projection parameters only through the ``constants`` list.
    """

    def __init__(
        self,
        parallels: tuple[float, float],
        origin_latitude: float,
        origin_longitude: float,
        false_easting: float,
        false_northing: float,
        unit_m: float = US_FOOT_M,
        semi_major_axis_m: float = 6378137.0,
        inverse_flattening: float = 298.257222101,
    ) -> None:
        south, north = sorted(parallels)
        if not (
            -90 < south <= north < 90 and south != -north and abs(origin_latitude) <= 90
        ):
            raise ValueError("the latitudes do not define a cone")
        if min(unit_m, semi_major_axis_m) <= 0:
            raise ValueError("the unit and the axis must be positive")
        flattening = 1 / inverse_flattening
        third_flattening = flattening / (2 - flattening)
        eccentricity = math.sqrt(flattening * (2 - flattening))

        def isometric_latitude(latitude: float) -> float:
            sin_lat = math.sin(math.radians(latitude))
            return math.atanh(sin_lat) - eccentricity * math.atanh(
                eccentricity * sin_lat
            )

        def parallel_radius(latitude: float) -> float:
            lat_rad = math.radians(latitude)
            return (
                semi_major_axis_m
                / unit_m
                * math.cos(lat_rad)
                / math.sqrt(1 - (eccentricity * math.sin(lat_rad)) ** 2)
            )

        cone_constant = math.sin(math.radians((south + north) / 2))
        if north - south > _TANGENT_DEGREES:
            cone_constant = math.log(
                parallel_radius(south) / parallel_radius(north)
            ) / (isometric_latitude(north) - isometric_latitude(south))
        # For a cone around the south pole, the cone constant and every radius, including this one, are negative.
        equator_radius = (
            parallel_radius(south)
            / cone_constant
            * math.exp(cone_constant * isometric_latitude(south))
        )
        origin_is_apex = origin_latitude == math.copysign(90, cone_constant)
        origin_radius = (
            0
            if origin_is_apex
            else equator_radius
            * math.exp(-cone_constant * isometric_latitude(origin_latitude))
        )
        series = [
            sum(
                coeff * third_flattening**power
                for power, coeff in enumerate(row, order)
            )
            for order, row in enumerate(_LATITUDE_SERIES, 1)
        ]
        apex = false_easting, false_northing + origin_radius
        self.constants = list(
            map(
                float,
                [
                    eccentricity,
                    cone_constant,
                    equator_radius,
                    origin_longitude,
                    *apex,
                    *series,
                ],
            )
        )
        if not all(map(math.isfinite, self.constants)):
            raise ValueError("the parameters are out of range")
        self._use(map(literal, self.constants))

    @classmethod
    def in_column(cls, column: str) -> LambertConic:
        """Create a projection that reads its ``constants`` from an array column, so that it can vary by row."""
        projection = cls.__new__(cls)
        projection._use(
            f"{column}[{index}]" for index in range(len(STATE_PLANE.constants))
        )
        return projection

    def equals_column(self, column: str) -> str:
        """Check that an array column matches ``constants``, with a tolerance for parameters rounded in text form."""
        excess_errors = f"zip_with({column}, array({literals(self.constants)}), (a, b) -> abs(a - b) - 1e-9D * abs(b))"
        return f"(array_max({excess_errors}) <= 0)"

    def easting(self, latitude: str = "latitude", longitude: str = "longitude") -> str:
        return f"({self._apex_x} + {self._radius(latitude)} * sin({self._bearing(longitude)}))"

    def northing(self, latitude: str = "latitude", longitude: str = "longitude") -> str:
        return f"({self._apex_y} - {self._radius(latitude)} * cos({self._bearing(longitude)}))"

    def longitude(self, x: str, y: str) -> str:
        east, south = (
            f"signum({self._cone}) * ({offset})"
            for offset in (f"{x} - {self._apex_x}", f"{self._apex_y} - {y}")
        )
        return f"({self._meridian} + degrees(atan2({east}, {south})) / {self._cone})"

    def latitude(self, x: str, y: str) -> str:
        return self._geographic(self._conformal(x, y))

    def degree_columns(self, x: str, y: str) -> list[str]:
        return [
            f"{self.longitude(x, y)} AS longitude",
            f"{self.latitude(x, y)} AS latitude",
        ]

    def to_degrees(self, geometry: str) -> str:
        """Inverse-project a geometry, so that each vertex has its longitude in ``x`` and its latitude in ``y``."""
        conformal_vertex = f"named_struct('x', {self.longitude('v.x', 'v.y')}, 'y', {self._conformal('v.x', 'v.y')})"
        geographic_vertex = f"named_struct('x', w.x, 'y', {self._geographic('w.y')})"
        return f"transform({geometry}, part -> transform(transform(part, v -> {conformal_vertex}), w -> {geographic_vertex}))"

    def from_degrees(self, geometry: str) -> str:
        vertex = f"named_struct('x', {self.easting('d.y', 'd.x')}, 'y', {self.northing('d.y', 'd.x')})"
        return f"transform({geometry}, line -> transform(line, d -> {vertex}))"

    def _use(self, constants: Iterable[str]) -> None:
        self._eccentricity, self._cone, self._equator_radius, self._meridian, *rest = (
            constants
        )
        self._apex_x, self._apex_y, *self._series = rest

    def _bearing(self, longitude: str) -> str:
        return f"{self._cone} * radians({longitude} - {self._meridian})"

    def _radius(self, latitude: str) -> str:
        sin_lat = f"sin(radians({latitude}))"
        isometric_latitude = f"atanh({sin_lat}) - {self._eccentricity} * atanh({self._eccentricity} * {sin_lat})"
        return f"{self._equator_radius} * exp(-{self._cone} * ({isometric_latitude}))"

    def _conformal(self, x: str, y: str) -> str:
        radius = f"hypot({x} - {self._apex_x}, {self._apex_y} - {y})"
        return f"(pi() / 2 - 2 * atan(pow({radius} / abs({self._equator_radius}), 1 / {self._cone})))"

    def _geographic(self, conformal_lat: str) -> str:
        terms = " + ".join(
            f"{coeff} * sin({2 * order} * {conformal_lat})"
            for order, coeff in enumerate(self._series, 1)
        )
        return f"degrees({conformal_lat} + ({terms}))"


# EPSG:2229, California state plane zone 5, in US feet.
STATE_PLANE = LambertConic(
    parallels=(34 + 2 / 60, 35 + 28 / 60),
    origin_latitude=33.5,
    origin_longitude=-118.0,
    false_easting=6561666.666666666,
    false_northing=1640416.666666667,
)
