"""Geographic bounding boxes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BoundingBox:
    """A range of ``latitude`` and ``longitude``, in degrees."""

    south: float
    north: float
    west: float
    east: float
    with_border: bool = True

    def contains(self) -> Column:
        """Return whether a row's coordinates are inside the box. Null or NaN coordinates never match."""
        latitude = F.col("latitude")
        longitude = F.col("longitude")
        if self.with_border:
            return latitude.between(self.south, self.north) & longitude.between(
                self.west, self.east
            )
        return (
            (latitude > self.south)
            & (latitude < self.north)
            & (longitude > self.west)
            & (longitude < self.east)
        )


# The city bounds, and a slightly wider extent used for maps.
CITY_BOUNDS = BoundingBox(
    south=-23.1, north=-22.7, west=-43.8, east=-43.1, with_border=False
)
MAP_EXTENT = BoundingBox(south=-23.2, north=-22.6, west=-43.9, east=-43.0)
