"""Points, bounding boxes, grid cells and great-circle distances."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod, shiftright

from triplake.functions.values import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


class Point(NamedTuple):
    """The names of the columns holding a location's longitude and latitude in degrees."""

    longitude: str
    latitude: str

    def of(self, struct_col: str) -> "Point":
        """Return a point that refers to the same fields nested in `struct_col`."""
        return Point(*(f"{struct_col}.{name}" for name in self))


PICKUP = Point("pickup_longitude", "pickup_latitude")
DROPOFF = Point("dropoff_longitude", "dropoff_latitude")


class Box(NamedTuple):
    """An inclusive longitude-latitude bounding box. Bounds are numbers or column names."""

    longitude_min: float | str
    longitude_max: float | str
    latitude_min: float | str
    latitude_max: float | str

    @classmethod
    def from_columns(cls, struct_col: str | None = None) -> "Box":
        """Build a box from columns named after its bounds, optionally nested in `struct_col`."""
        return cls(
            *(
                name if struct_col is None else f"{struct_col}.{name}"
                for name in cls._fields
            )
        )

    def contains_sql(self, point: Point) -> str:
        """Return a SQL predicate that is true when `point` is inside the box.

        Null or NaN coordinates never match. A box with null, NaN or reversed bounds is empty.
        """
        west, east, south, north = (
            bound if isinstance(bound, str) else f"double('{float(bound)}')"
            for bound in self
        )
        x, y = point
        return f"""({x} >= {west} AND {x} <= {east} AND NOT isnan({east})
            AND {y} >= {south} AND {y} <= {north} AND NOT isnan({north}))"""

    def contains(self, point: Point) -> Column:
        """Return `contains_sql` as a Column."""
        return expr(self.contains_sql(point))


# The taxi service area and its local time zone.
CITY_BOUNDS = Box(-74.0, -73.0, 40.5, 41.0)
CITY_TIME_ZONE = "America/New_York"

WORLD_BOUNDS = Box(-180.0, 180.0, -90.0, 90.0)

CELL_COLUMNS = ("cell_x", "cell_y")
ROUTE_COLUMNS = ("from_x", "from_y", "to_x", "to_y")


def grid_cell(
    point: Point, cells_per_degree: int, prefix: str = "cell"
) -> tuple[Column, Column]:
    """Return the grid cell containing `point` as columns `<prefix>_x` and `<prefix>_y`."""
    x, y = (f"try_cast(floor({coord} * {cells_per_degree}) AS INT)" for coord in point)
    return expr(f"{x} AS {prefix}_x"), expr(f"{y} AS {prefix}_y")


def route_cells(cells_per_degree: int) -> tuple[Column, ...]:
    """Return a trip's pickup and drop-off grid cells as the `ROUTE_COLUMNS`."""
    return *grid_cell(PICKUP, cells_per_degree, "from"), *grid_cell(
        DROPOFF, cells_per_degree, "to"
    )


def encode_cell_id(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Encode a grid cell as a single BIGINT that sorts by `x`, then `y`."""
    return as_column(x).cast("long") * 2**32 + (as_column(y) + 2**31)


def decode_cell_id(
    cell_id: ColumnOrName, prefix: str = "cell"
) -> tuple[Column, Column]:
    """Decode an `encode_cell_id` value into columns `<prefix>_x` and `<prefix>_y`."""
    x = shiftright(cell_id, 32)
    y = pmod(cell_id, lit(2**32)) - 2**31
    return x.cast("int").alias(f"{prefix}_x"), y.cast("int").alias(f"{prefix}_y")


def distance_sql(start: Point, end: Point) -> str:
    """Return SQL for the haversine distance in km, which is exactly 0 for identical points."""
    (lon_a, lat_a), (lon_b, lat_b) = start, end
    return haversine_sql(f"{lon_b} - {lon_a}", f"{lat_b} - {lat_a}", lat_a, lat_b)


def haversine_sql(delta_lon: str, delta_lat: str, lat_a: str, lat_b: str) -> str:
    """Return SQL for the haversine distance in km, given deltas and latitudes in degrees."""
    lat_term = f"pow(sin(radians({delta_lat}) / 2), 2)"
    lon_term = f"pow(sin(radians({delta_lon}) / 2), 2)"
    cos_product = f"cos(radians({lat_a})) * cos(radians({lat_b}))"
    return f"({2 * EARTH_RADIUS_KM}D * asin(sqrt({lat_term} + {cos_product} * {lon_term})))"


def distance_km(start: Point = PICKUP, end: Point = DROPOFF) -> Column:
    """Return `distance_sql` as a Column."""
    return expr(distance_sql(start, end))
