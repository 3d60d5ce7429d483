"""Distances, bounding boxes and grid cells. Coordinates are in degrees and are passed as column names."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371
AXES = ("x", "y", "z")


@dataclass(frozen=True)
class Box:
    """A latitude/longitude bounding box with inclusive bounds."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float

    def __post_init__(self) -> None:
        if not (self.lat_min < self.lat_max and self.lon_min < self.lon_max):
            raise ValueError(
                f"each minimum of a box must lie below its maximum, got {self}"
            )

    @classmethod
    def parse(cls, text: str) -> "Box":
        """Parse ``lat_min lat_max lon_min lon_max``, separated by spaces or commas."""
        bounds = text.replace(",", " ").split()
        if len(bounds) != 4:
            raise ValueError(
                f"a box is four numbers, lat_min lat_max lon_min lon_max, got {text!r}"
            )
        return cls(*map(float, bounds))

    def contains(
        self, latitude: str = "latitude", longitude: str = "longitude"
    ) -> Column:
        """Return true if the point is inside the box, false if either coordinate is out of bounds, otherwise null."""
        latitude_in_range = F.col(latitude).between(self.lat_min, self.lat_max)
        return latitude_in_range & F.col(longitude).between(self.lon_min, self.lon_max)


def distance_km(
    from_latitude: str, from_longitude: str, to_latitude: str, to_longitude: str
) -> Column:
    """Compute the great-circle distance with the haversine formula; null if any coordinate is null."""
    haversine = (
        f"pow(sin(radians({to_latitude} - {from_latitude}) / 2), 2) + cos(radians({from_latitude}))"
        f" * cos(radians({to_latitude})) * pow(sin(radians({to_longitude} - {from_longitude}) / 2), 2)"
    )
    # For antipodal points, rounding error can push the haversine just above 1, where asin returns NaN.
    return F.expr(f"{2 * EARTH_RADIUS_KM} * nanvl(asin(sqrt({haversine})), pi() / 2)")


def to_cartesian_km(
    latitude: str = "latitude", longitude: str = "longitude"
) -> dict[str, Column]:
    """Return Cartesian coordinates by axis, avoiding the antimeridian discontinuity and the polar singularities."""
    axis_distance = f"{EARTH_RADIUS_KM} * cos(radians({latitude}))"
    return {
        "x": F.expr(f"{axis_distance} * cos(radians({longitude}))"),
        "y": F.expr(f"{axis_distance} * sin(radians({longitude}))"),
        "z": F.expr(f"{EARTH_RADIUS_KM} * sin(radians({latitude}))"),
    }


def grid_index(coordinate: str, cells_per_degree: int) -> Column:
    """Return the row or column index of the grid cell that contains a coordinate."""
    return F.expr(f"CAST(floor({coordinate} * {cells_per_degree}) AS INT)")


def map_cell(cells_per_degree: int) -> dict[str, Column]:
    """Return the grid indices ``cell_y`` and ``cell_x`` for a row's ``latitude`` and ``longitude``."""
    return {
        "cell_y": grid_index("latitude", cells_per_degree),
        "cell_x": grid_index("longitude", cells_per_degree),
    }


def has_position() -> Column:
    """Check whether ``latitude`` and ``longitude`` are both finite numbers."""
    return F.expr("coalesce(abs(latitude) + abs(longitude) < double('inf'), false)")
