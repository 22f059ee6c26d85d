"""Spatial reports: gridded weather, gap filling from neighbours and rain system tracking."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    lit,
    struct,
)

from barolake.frames import materialize, union_all
from barolake.functions import geo
from barolake.functions.measures import (
    finite_or_null,
    is_positive,
    valid_temperature_or_null,
)
from barolake.functions.times import HOUR, to_micros, micros_between, time_bucket_index
from barolake.operators.components import connected_components
from barolake.operators.joins import lookup_join
from barolake.operators.proximity import get_city_sites, explode_nearby_occupied_cells
from barolake.reports.dashboards import group_by_city_day
from barolake.reports.series import hourly_temperatures

_TILES_PER_SIDE = 8


def grid_daily_weather(gold: DataFrame, locations: DataFrame) -> DataFrame:
    """Return daily temperature and precipitation per one-degree cell, weighting cities equally."""
    city_days = group_by_city_day(gold).agg(
        avg(valid_temperature_or_null("avg_temperature_c")).alias("temperature"),
        coalesce(F.sum(finite_or_null("total_precipitation_mm")), lit(0.0)).alias(
            "precipitation"
        ),
    )
    return (
        lookup_join(city_days, get_city_sites(locations), ["city"])
        .groupBy(
            floor("latitude").cast("int").alias("cell_latitude"),
            floor("longitude").cast("int").alias("cell_longitude"),
            "observation_date",
        )
        .agg(
            count("*").alias("cities"),
            avg("temperature").alias("avg_temperature_c"),
            avg("precipitation").alias("avg_precipitation_mm"),
            F.max("precipitation").alias("max_precipitation_mm"),
        )
    )


def neighbour_gap_fill(
    gold: DataFrame, neighbours: DataFrame, min_hours: int = 24
) -> DataFrame:
    """Impute temperatures missing after a city's first reading by inverse distance weighting.

    ``neighbours`` has a few rows of ``city``, ``neighbour`` and ``distance_km`` per city. A
    neighbour is used only if it has at least ``min_hours`` overlapping hours with the city. Its
    reading is offset by their mean difference and weighted by the inverse square of their distance,
    which is clamped to a minimum of 1 km.
    """
    city_readings = hourly_temperatures(gold).toDF("city", "hour_start", "own_c")
    neighbour_readings = lookup_join(
        city_readings.toDF("neighbour", "hour_start", "other_c"),
        neighbours,
        ["neighbour"],
    )
    paired = materialize(
        neighbour_readings.join(city_readings, ["city", "hour_start"], "left")
    )
    difference = col("own_c") - col("other_c")
    offsets = (
        paired.groupBy("city", "neighbour")
        .agg(avg(difference).alias("offset"), count(difference).alias("hours"))
        .filter(col("hours") >= min_hours)
        .join(
            city_readings.groupBy("city").agg(F.min("hour_start").alias("first_hour")),
            "city",
        )
    )
    weight = F.pow(greatest("distance_km", lit(1.0)), -2)
    estimate = F.sum(weight * (col("other_c") + col("offset"))) / F.sum(weight)
    return (
        lookup_join(
            paired.filter(col("own_c").isNull()), offsets, ["city", "neighbour"]
        )
        .filter(col("hour_start") > col("first_hour"))
        .groupBy("city", "hour_start")
        .agg(estimate.alias("temperature_c"), count("*").cast("int").alias("donors"))
    )


def rain_systems(
    gold: DataFrame, locations: DataFrame, radius_km: float = 50.0
) -> DataFrame:
    """Cluster wet city hours, transitively linking those within ``radius_km`` and one hour.

    As in grid-based DBSCAN, cells are small enough that all wet rows in the same cell and clock
    hour are connected. Each such *patch* is a single graph node with a bounded number of edges,
    regardless of how many cities it contains.
    """
    chord_km = geo.arc_to_chord(radius_km)
    cell_size_km = 0.999 * chord_km / math.sqrt(3)
    wet_hours = materialize(
        lookup_join(
            gold.filter(is_positive("total_precipitation_mm")),
            get_city_sites(locations),
            ["city"],
        )
        .select("city", "hour_start", "total_precipitation_mm", "site")
        .withColumns(
            {
                "hour": time_bucket_index("hour_start", HOUR),
                "home": geo.to_grid_cell("site", cell_size_km),
            }
        )
        .withColumn("node", _patch_id(col("hour"), "home"))
    )
    labels = connected_components(_build_patch_edges(wet_hours, chord_km, cell_size_km))
    per_city = (
        lookup_join(wet_hours, labels, ["node"], "left")
        .groupBy(coalesce("component", "node").alias("system"), "city")
        .agg(
            F.min("hour_start").alias("first_hour"),
            F.max("hour_start").alias("last_hour"),
            count("*").alias("hours"),
            F.sum("total_precipitation_mm").alias("total_mm"),
        )
    )
    return (
        per_city.groupBy("system")
        .agg(
            F.min("first_hour").alias("first_hour"),
            F.min(struct("first_hour", "city"))["city"].alias("first_city"),
            F.max("last_hour").alias("last_hour"),
            count("*").alias("cities"),
            F.sum("hours").alias("city_hours"),
            F.sum("total_mm").alias("total_mm"),
        )
        .drop("system")
    )


def _patch_id(hour: Column, cell: str) -> Column:
    """Build a patch id. Patches that are close in time and space sort close together."""
    return concat_ws(" ", hour, *[col(cell)[axis] for axis in geo.AXES])


def _build_patch_edges(
    wet_hours: DataFrame, chord_km: float, cell_size_km: float
) -> DataFrame:
    """Return edges ``(a, b)`` between patches that have at least one pair of linked rows.

    Each site is tested against the bounding boxes of nearby patches. A box entirely within
    ``chord_km`` yields an edge, and one entirely outside is pruned. A box that crosses the boundary
    is subdivided into smaller tiles and retested only if the two patches have no edge yet. This
    avoids a pairwise join of cities.
    """
    points = wet_hours.groupBy("node", "hour", "home", "site").agg(
        F.min("hour_start").alias("earliest"), F.max("hour_start").alias("latest")
    )
    nearby_cells = explode_nearby_occupied_cells(
        wet_hours.select("site").distinct(), chord_km, cell_size_km
    )
    # Test each patch pair once: from the earlier hour, or from the lower cell within the same hour.
    candidates = (
        lookup_join(points, nearby_cells, ["site"])
        .withColumn("later", explode(lit([0, 1])))
        .filter((col("later") == 1) | (col("home") < col("cell")))
        .withColumns(
            {"a": col("node"), "b": _patch_id(col("hour") + col("later"), "cell")}
        )
        .select("a", "b", "site", "latest", col("cell").alias("asked"))
    )
    edge_dfs = []
    parent_size_km = cell_size_km
    tile_size_km = cell_size_km
    while not edge_dfs or not candidates.isEmpty():
        tiles = points.groupBy(
            col("node").alias("b"),
            geo.to_grid_cell("site", parent_size_km).alias("asked"),
            geo.to_grid_cell("site", tile_size_km).alias("tile"),
        ).agg(
            geo.bounding_box("site").alias("box"), F.min("earliest").alias("earliest")
        )
        tile_matches = materialize(
            lookup_join(candidates, tiles, ["b", "asked"])
            .filter(geo.min_distance_to_box("site", "box") <= chord_km)
            .filter(micros_between("latest", "earliest") <= to_micros(HOUR))
            .withColumn("linked", geo.max_distance_to_box("site", "box") <= chord_km)
            .select("a", "b", "site", "latest", col("tile").alias("asked"), "linked")
        )
        edge_dfs.append(tile_matches.filter("linked").select("a", "b").distinct())
        candidates = lookup_join(
            tile_matches.filter("NOT linked"), edge_dfs[-1], ["a", "b"], "left_anti"
        )
        parent_size_km = tile_size_km
        tile_size_km = tile_size_km / _TILES_PER_SIDE
    return union_all(edge_dfs)
