"""City-specific configuration for the ride jobs."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, map_from_arrays, try_element_at

from kerbline.functions.grid import Grid

NOT_A_TERMINAL = "NOT_A_TERMINAL"


@dataclass(frozen=True)
class City:
    """A city's grid, time zone, airport terminal cells and metres-per-degree conversion factors."""

    grid: Grid
    time_zone: str
    terminals: Mapping[str, int]
    metres_per_lon: float
    metres_per_lat: float

    def __post_init__(self) -> None:
        if not self.terminals:
            raise ValueError("a city needs at least one terminal")

    def is_terminal(self, cell_col: str) -> Column:
        return col(cell_col).isin(*self.terminals.values())

    def terminal(self, cell_col: str) -> Column:
        """Return the name of the first terminal listed for the cell, or `NOT_A_TERMINAL`."""
        name_by_cell = {
            cell_id: name for name, cell_id in reversed(list(self.terminals.items()))
        }
        lookup = map_from_arrays(
            lit(list(name_by_cell)), lit(list(name_by_cell.values()))
        )
        return coalesce(try_element_at(lookup, col(cell_col)), lit(NOT_A_TERMINAL))


NEW_YORK = City(
    # 250 columns by 400 rows of cells, each about 118 by 139 metres.
    grid=Grid(
        west=-74.05,
        east=-73.7,
        south=40.5,
        north=41.0,
        cell_width=0.0014,
        cell_height=0.00125,
    ),
    time_zone="America/New_York",
    # The grid cells of the six terminals of JFK airport.
    terminals={
        "TERMINAL_1": 71436,
        "TERMINAL_2": 71688,
        "TERMINAL_3": 71191,
        "TERMINAL_4": 70945,
        "TERMINAL_5": 70190,
        "TERMINAL_6": 70686,
    },
    metres_per_lon=84300.0,
    metres_per_lat=111200.0,
)
