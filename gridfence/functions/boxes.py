"""Bounding boxes in WGS84 degrees."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col


@dataclass(frozen=True)
class BoundingBox:
    """A bounding box with positive area and inclusive bounds. It never crosses the antimeridian."""

    north: float
    south: float
    west: float
    east: float

    def __post_init__(self) -> None:
        if not (self.south < self.north and self.west < self.east):
            raise ValueError(f"{self} is inverted or has no area")

    @property
    def label(self) -> str:
        """A unique folder name for this box's results."""
        if self == LONDON:
            return "london"
        return "_".join(
            f"{side[0]}{float(edge)}" for side, edge in asdict(self).items()
        )

    def holds(self, latitude: str = "latitude", longitude: str = "longitude") -> Column:
        """Return whether the box contains a position: false for NaN, and never true for null."""
        within_latitudes = col(latitude).between(self.south, self.north)
        return within_latitudes & col(longitude).between(self.west, self.east)

    def widened(self, degrees: float) -> BoundingBox:
        """Return the box expanded by `degrees` on every side. A negative value shrinks it.

        Uses decimal arithmetic so that a position specified exactly on a new edge is inside.
        """

        def shift_edge(edge: float, direction: int) -> float:
            return float(Decimal(str(edge)) + direction * Decimal(str(degrees)))

        return BoundingBox(
            shift_edge(self.north, 1),
            shift_edge(self.south, -1),
            shift_edge(self.west, -1),
            shift_edge(self.east, 1),
        )


# The bounds of London, which the default report covers.
LONDON = BoundingBox(north=51.6919, south=51.2868, west=-0.5104, east=0.3340)
