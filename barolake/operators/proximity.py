"""Proximity search using equi-joins on a spatial grid to avoid a cross join."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    least,
    lit,
    log2,
    min_by,
    row_number,
    sequence,
    struct,
)

from barolake.functions import geo
from barolake.functions.measures import clamp, round_for_comparison
from barolake.operators.joins import lookup_join

# Tolerance added to every search radius. It is well above floating-point error and the precision
# used for distance ties, so sites exactly on the boundary still match.
_MARGIN_KM = 1e-4


def get_city_sites(locations: DataFrame) -> DataFrame:
    """Return each city's first location with valid coordinates, adding its Cartesian ``site``."""
    return (
        locations.filter(col("name").isNotNull() & geo.has_valid_coordinates())
        .groupBy(col("name").alias("city"))
        .agg(
            F.min("location_id").alias("location_id"),
            *[
                min_by(name, "location_id").alias(name)
                for name in ("latitude", "longitude")
            ],
        )
        .withColumn("site", geo.to_cartesian("latitude", "longitude"))
    )


def explode_nearby_cells(
    df: DataFrame,
    site_col: str,
    radius_km: Column | float,
    cell_size_km: Column | float,
) -> DataFrame:
    """Replicate each row for every grid ``cell`` that may lie within ``radius_km`` of its site."""
    for axis in geo.AXES:
        bounds = [
            floor((col(site_col)[axis] + offset) / cell_size_km)
            for offset in (-radius_km, radius_km)
        ]
        df = df.withColumn(axis, explode(sequence(*bounds)))
    return df.withColumn("cell", struct(*geo.AXES)).drop(*geo.AXES)


def explode_nearby_occupied_cells(
    df: DataFrame, radius_km: float, cell_size_km: float
) -> DataFrame:
    """Replicate each row for every ``cell`` whose sites' bounding box is within ``radius_km``."""
    cell = geo.to_grid_cell("site", cell_size_km).alias("cell")
    bounding_boxes = df.groupBy(cell).agg(geo.bounding_box("site").alias("box"))
    candidates = lookup_join(
        explode_nearby_cells(df, "site", radius_km + _MARGIN_KM, cell_size_km),
        bounding_boxes,
        ["cell"],
    )
    return candidates.filter(geo.min_distance_to_box("site", "box") <= radius_km).drop(
        "box"
    )


def find_nearest_neighbours(cities: DataFrame, k: int, max_km: float) -> DataFrame:
    """Return each city's ``k`` nearest neighbours within ``max_km``, breaking ties by name.

    A multi-resolution grid gives exact results without all-pairs comparisons in dense regions.
    Cell size halves at each level. The smallest enclosing cell with enough cities bounds a site's
    search radius, and the search uses the grid level of about that size.
    """
    required_count = k + 1
    max_chord_km = geo.arc_to_chord(max_km)
    max_radius_km = max_chord_km + _MARGIN_KM
    max_level = int(math.log2(max_radius_km / _MARGIN_KM))
    cell_size_km = 2 * max_radius_km / F.pow(2, "level")

    # Among co-located cities, only the first few by name can be nearest neighbours. Joins use a
    # sort-merge hint because Spark's size estimate ignores the rows exploded per level.
    candidates = (
        cities.withColumn(
            "rank", row_number().over(Window.partitionBy("site").orderBy("city"))
        )
        .filter(col("rank") <= required_count)
        .withColumn("level", explode(sequence(lit(0), lit(max_level))))
        .select(
            "city",
            "site",
            "rank",
            "level",
            geo.to_grid_cell("site", cell_size_km).alias("cell"),
        )
    )
    dense_cells = (
        candidates.groupBy("level", "cell")
        .agg(count("*").alias("crowd"), geo.bounding_box("site").alias("box"))
        .filter(col("crowd") >= required_count)
    )
    search_radius = (
        least(F.min(geo.max_distance_to_box("site", "box")), lit(max_chord_km))
        + _MARGIN_KM
    )
    search_level = clamp(log2(max_radius_km / col("reach")), 0, max_level).cast("int")
    query_sites = (
        lookup_join(
            candidates.filter("rank = 1"),
            dense_cells.hint("merge"),
            ["level", "cell"],
            "left",
        )
        .groupBy("site")
        .agg(search_radius.alias("reach"))
        .withColumn("level", search_level)
    )
    grid_index = candidates.withColumnsRenamed(
        {"city": "neighbour", "site": "other"}
    ).hint("merge")
    chord_km = geo.chord_distance("site", "other")
    matches = (
        lookup_join(
            explode_nearby_cells(query_sites, "site", col("reach"), cell_size_km),
            grid_index,
            ["level", "cell"],
        )
        .filter(chord_km <= least("reach", lit(max_chord_km)))
        .select("site", "neighbour", geo.chord_to_arc(chord_km).alias("distance_km"))
    )
    city_pairs = lookup_join(
        cities, _keep_nearest_pairs(matches, "site", required_count), ["site"]
    ).filter("city != neighbour")
    return _keep_nearest_pairs(city_pairs, "city", k).select(
        "city", "place", "neighbour", "distance_km"
    )


def _keep_nearest_pairs(pairs: DataFrame, partition_col: str, k: int) -> DataFrame:
    window = Window.partitionBy(partition_col).orderBy(
        round_for_comparison(col("distance_km")), "neighbour"
    )
    return pairs.withColumn("place", row_number().over(window)).filter(
        col("place") <= k
    )
