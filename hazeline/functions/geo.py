"""Geospatial helpers: bounding boxes, grid cells, Web Mercator tiles and spherical distances."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, concat, expr, least, lit, when

EARTH_RADIUS_KM = 6371.0


@dataclass(frozen=True)
class Box:
    """An area between two latitudes and two longitudes, in degrees."""

    south: float
    north: float
    west: float
    east: float

    def __post_init__(self) -> None:
        if not (self.south < self.north and self.west < self.east):
            raise ValueError(f"{self} has no area")

    def contains(self, lat: str = "lat", lon: str = "lon") -> Column:
        """Check whether a point lies in the box, edges included."""
        return col(lat).between(self.south, self.north) & col(lon).between(
            self.west, self.east
        )

    def quadrant(self, lat: str = "lat", lon: str = "lon") -> Column:
        """Return a point's quadrant of the box, e.g. `south_west`. Points on a midline count as north or east."""
        is_south = col(lat) < (self.north - self.south) / 2 + self.south
        is_west = col(lon) < (self.east - self.west) / 2 + self.west
        return concat(
            when(is_south, "south_").when(~is_south, "north_"),
            when(is_west, "west").when(~is_west, "east"),
        )


# The default bounding box for sweeps.
EUROPE = Box(
    south=36.11895420075611,
    north=67.09803998799359,
    west=-5.557125374268824,
    east=41.40564145542043,
)


def parse_coordinate(column: str) -> Column:
    """Parse a string column as a finite decimal number, ignoring surrounding whitespace; null if invalid."""
    number = col(column).try_cast("double")
    is_decimal = (
        col(column)
        .cast("string")
        .rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
    )
    return when(is_decimal & (F.abs(number) < math.inf), number)


def _grid_steps_sql(column: str, decimals: int) -> str:
    """Build SQL for the signed number of grid steps nearest to a coordinate, as a double.

    This matches `round` without allocating a BigDecimal per row: the division yields exactly the double that prints
    as the midpoint, so comparing against it rounds decimal ties away from zero.
    """
    lower_step = f"rint(abs({column}) * 1e{decimals} - 5e-1)"
    return f"signum({column}) * ({lower_step} + IF(abs({column}) >= ({lower_step} + 5e-1) / 1e{decimals}, 1, 0))"


def snap_to_grid(column: str, decimals: int = 1) -> Column:
    """Round a coordinate to `decimals` places, with decimal ties away from zero. Never returns negative zero."""
    return expr(f"{_grid_steps_sql(column, decimals)} / 1e{decimals} + 0e0")


def cell_index(column: str, decimals: int = 1) -> Column:
    """Return the `snap_to_grid` result as an integer grid index for neighbour lookups: 52.25 gives 523.

    Corrupt coordinates are clamped to 1e18 steps, so that adding a neighbour offset cannot overflow.
    """
    steps = _grid_steps_sql(column, decimals)
    return expr(
        f"floor(IF(abs({column}) < 1e{18 - decimals}, {steps}, signum({column}) * 1e18))"
    )


def floor_to_degree(column: str) -> Column:
    """Round a coordinate down to whole degrees."""
    return expr(f"try_cast(floor({column}) AS INT)")


def tile_x(lon: str, zoom: int) -> Column:
    """Return the Web Mercator tile column of a longitude."""
    return expr(f"int(floor({2**zoom} * ({lon} + 180) / 360))")


def tile_y(lat: str, zoom: int) -> Column:
    """Return the Web Mercator tile row of a latitude."""
    mercator_y = f"ln(tan(radians({lat})) + 1 / cos(radians({lat})))"
    return expr(f"int(floor({2**zoom} * (1 - {mercator_y} / pi()) / 2))")


def unit_vector(lat: str, lon: str) -> Column:
    """Convert a position to an (x, y, z) unit vector struct, avoiding special cases at the poles and date line."""
    return expr(f"""named_struct(
        'x', cos(radians({lat})) * cos(radians({lon})),
        'y', cos(radians({lat})) * sin(radians({lon})),
        'z', sin(radians({lat})))""")


def chord_distance(first: str, second: str) -> Column:
    """Return the Euclidean distance between two (x, y, z) structs, which is monotonic in great-circle distance."""
    deltas = [f"({first}.{axis} - {second}.{axis})" for axis in "xyz"]
    return expr(f"sqrt({' + '.join(f'{delta} * {delta}' for delta in deltas)})")


def chord_to_km(length: Column) -> Column:
    """Convert a chord length on the unit sphere to a great-circle distance on Earth."""
    return asin(least(length / 2, lit(1.0))) * (2 * EARTH_RADIUS_KM)


def km_to_chord(km: float) -> float:
    """Convert a great-circle distance on Earth to a chord length on the unit sphere."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)
