"""Geospatial distances and a grid index for proximity searches.

A *point* is a struct of ``x``, ``y`` and ``z``, in kilometres from the Earth's centre. The
straight-line (*chord*) distance between two points increases with their great-circle distance, so
searches can run in Cartesian space without special handling for the antimeridian or the poles.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Return whether a row's ``latitude`` and ``longitude`` are within their valid ranges."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def to_cartesian(latitude: str, longitude: str) -> Column:
    """Convert latitude and longitude in degrees to a Cartesian point."""
    lat = radians(latitude)
    lon = radians(longitude)
    unit_vector = {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}
    return _build_point(lambda axis: EARTH_RADIUS_KM * unit_vector[axis])


def arc_to_chord(arc_km: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def chord_to_arc(chord_km: Column) -> Column:
    """Convert a chord length to a great-circle distance."""
    return 2 * EARTH_RADIUS_KM * asin(least(chord_km / (2 * EARTH_RADIUS_KM), lit(1.0)))


def chord_distance(point_a: str, point_b: str) -> Column:
    """Return the Euclidean distance between two points."""
    return _euclidean_norm(lambda axis: col(point_a)[axis] - col(point_b)[axis])


def bounding_box(point: str) -> Column:
    """Aggregate a group's points into a bounding box with ``low`` and ``high`` corners."""
    return struct(
        _build_point(lambda axis: F.min(col(point)[axis])).alias("low"),
        _build_point(lambda axis: F.max(col(point)[axis])).alias("high"),
    )


def min_distance_to_box(point: str, box: str) -> Column:
    """Return a lower bound on the distance from ``point`` to any point in the bounding box."""
    coords = col(point)
    low = col(box)["low"]
    high = col(box)["high"]
    return _euclidean_norm(
        lambda axis: greatest(
            low[axis] - coords[axis], coords[axis] - high[axis], lit(0.0)
        )
    )


def max_distance_to_box(point: str, box: str) -> Column:
    """Return an upper bound on the distance from ``point`` to any point in the bounding box."""
    coords = col(point)
    low = col(box)["low"]
    high = col(box)["high"]
    return _euclidean_norm(
        lambda axis: greatest(coords[axis] - low[axis], high[axis] - coords[axis])
    )


def to_grid_cell(point: str, cell_size_km: Column | float) -> Column:
    """Return the index of the cubic grid cell that contains ``point``."""
    return _build_point(lambda axis: floor(col(point)[axis] / cell_size_km))


def _build_point(component_fn: Callable[[str], Column]) -> Column:
    return struct(*[component_fn(axis).alias(axis) for axis in AXES])


def _euclidean_norm(component_fn: Callable[[str], Column]) -> Column:
    x, y, z = map(component_fn, AXES)
    return sqrt(x * x + y * y + z * z)
