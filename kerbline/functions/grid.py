"""Column expressions for a rectangular grid over a city."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, inline, least, lit, when


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _to_double(value: Column | str) -> Column:
    return _to_column(value).cast("double")


@dataclass(frozen=True)
class Grid:
    """A uniform grid over a lon/lat bounding box, with row-major cell ids from the north-west corner.

    Bounds are inclusive; points on the east or south edge fall in the last column or row.
    Coordinates are cast to double before they are compared or divided.
    """

    west: float
    east: float
    south: float
    north: float
    cell_width: float
    cell_height: float

    def __post_init__(self) -> None:
        if not (self.west < self.east and self.south < self.north):
            raise ValueError("a grid needs west < east and south < north")
        if self.cell_width <= 0 or self.cell_height <= 0:
            raise ValueError("a grid needs a positive cell width and height")
        if self.size >= 2**31:
            raise ValueError("the grid has more cells than a 32-bit cell id can number")

    @property
    def columns(self) -> int:
        return math.ceil(round((self.east - self.west) / self.cell_width, 6))

    @property
    def rows(self) -> int:
        return math.ceil(round((self.north - self.south) / self.cell_height, 6))

    @property
    def size(self) -> int:
        """The number of cells, an upper bound on the size of any table with one row per cell."""
        return self.columns * self.rows

    def contains(self, lon: Column | str, lat: Column | str) -> Column:
        """Check whether a point is in the bounding box: false for NaN, and never true for null."""
        return _to_double(lon).between(self.west, self.east) & _to_double(lat).between(
            self.south, self.north
        )

    def cell(self, lon: Column | str, lat: Column | str) -> Column:
        """Return a point's cell id, or null if the point is out of bounds, null or NaN."""
        x = floor((_to_double(lon) - self.west) / self.cell_width)
        y = floor((self.north - _to_double(lat)) / self.cell_height)
        clamped_cell = self.cell_at(
            least(x, lit(self.columns - 1)), least(y, lit(self.rows - 1))
        )
        return when(self.contains(lon, lat), clamped_cell)

    def cell_at(self, x: Column, y: Column) -> Column:
        """Return the cell id at column `x` and row `y`; see `has_position` for their valid range."""
        return (x + y * self.columns).cast("int")

    def has_position(self, x: Column, y: Column) -> Column:
        return x.between(0, self.columns - 1) & y.between(0, self.rows - 1)

    def shifted(self, cell: Column | str, dx: Column | int, dy: Column | int) -> Column:
        """Return the cell `dx` columns east and `dy` rows south, or null if out of bounds."""
        x, y = self.x(cell) + dx, self.y(cell) + dy
        return when(self.has_position(x, y), self.cell_at(x, y))

    def x(self, cell: Column | str) -> Column:
        """Return the cell's zero-based column index, counted from the west."""
        return _to_column(cell) % self.columns

    def y(self, cell: Column | str) -> Column:
        """Return the cell's zero-based row index, counted from the north."""
        return (_to_column(cell) / self.columns).cast("int")

    def block_x(self, cell: Column | str, block_size: Column | int) -> Column:
        """Return the column index of the enclosing block of `block_size` by `block_size` cells."""
        return (self.x(cell) / block_size).cast("int")

    def block_y(self, cell: Column | str, block_size: Column | int) -> Column:
        """Return the row index of the enclosing block of `block_size` by `block_size` cells."""
        return (self.y(cell) / block_size).cast("int")

    def centre_lon(self, cell: Column | str) -> Column:
        return self.west + (self.x(cell) + 0.5) * self.cell_width

    def centre_lat(self, cell: Column | str) -> Column:
        return self.north - (self.y(cell) + 0.5) * self.cell_height


def offsets(radius_x: int, radius_y: int) -> Column:
    """Return a generator expression for all (`dx`, `dy`) offsets within the radii, including (0, 0)."""
    offset_structs = ", ".join(
        f"struct({dx} AS dx, {dy} AS dy)"
        for dy in range(-radius_y, radius_y + 1)
        for dx in range(-radius_x, radius_x + 1)
    )
    return inline(expr(f"array({offset_structs})"))
