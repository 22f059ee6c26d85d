"""Compute the exact median of neighbouring cities within a radius, without a pairwise join.

Each reading is replicated to the few grid cells within its radius, so shuffle size is linear in
the number of readings regardless of density. Each group covers one cell for a day, or as little as
an hour for dense cells, and its cities are bisected recursively. Readings within range of an
entire half are shared by all its cities and can be trimmed to their middle values. Only boundary
readings need per-city distance checks.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, hour, to_date

from barolake.frames import materialize
from barolake.functions import geo
from barolake.operators.joins import lookup_join
from barolake.operators.proximity import explode_nearby_occupied_cells
from barolake.session import register_module_by_value

register_module_by_value(__name__)

# Up to this many values, a full sort per city is faster than bisecting further.
_VALUES_PER_BATCH = 2**16
_RESULT_SCHEMA = (
    "city string, hour_start timestamp, value double, neighbours long, median double"
)


def compute_neighbour_medians(
    readings: DataFrame,
    cities: DataFrame,
    radius_km: float,
    readings_per_group: int = 2**17,
) -> DataFrame:
    """Return readings with same-hour neighbours, adding the ``neighbours`` count and ``median``.

    ``readings`` must have one finite ``value`` per ``city`` and ``hour_start``. ``cities`` provides
    each city's ``site``. Each group holds about ``readings_per_group`` readings, or one hour of a
    cell if that is larger.
    """
    chord_km = geo.arc_to_chord(radius_km)
    cell_size_km = 2 * chord_km + 1
    city_cells = explode_nearby_occupied_cells(
        materialize(cities.select("city", "site")), chord_km, cell_size_km
    )
    is_own_cell = col("cell") == geo.to_grid_cell("site", cell_size_km)
    city_cells = city_cells.select("city", "cell", "site.*", is_own_cell.alias("own"))
    bucket_counts = city_cells.groupBy("cell").agg(
        ceil(24 * count("*") / readings_per_group).alias("parts")
    )
    hour_bucket = hour("hour_start") % col("parts")
    return (
        lookup_join(
            readings,
            materialize(lookup_join(city_cells, bucket_counts, ["cell"])),
            ["city"],
        )
        .groupBy("cell", to_date("hour_start").alias("day"), hour_bucket.alias("part"))
        .applyInArrow(
            lambda table: _compute_cell_medians(table, chord_km), _RESULT_SCHEMA
        )
    )


class _Neighbourhood(NamedTuple):
    """The candidate neighbours (``rim``) and shared values (``common``) of a set of ``centres``.

    ``common`` holds values within range of every centre, with one column per hour. Each column is
    trimmed equally at the low and high ends, and ``omitted`` counts the total removed.
    """

    centres: np.ndarray
    rim: np.ndarray
    common: np.ndarray
    omitted: np.ndarray


def _compute_cell_medians(table: pa.Table, chord_km: float) -> pa.Table:
    city_idx, hour_idx = (
        table[name].combine_chunks().dictionary_encode().indices.to_numpy()
        for name in ("city", "hour_start")
    )
    values = np.full((city_idx.max() + 1, hour_idx.max() + 1), np.nan)
    values[city_idx, hour_idx] = table["value"].to_numpy()
    sites = np.empty((len(values), 3))
    sites[city_idx] = np.column_stack([table[axis].to_numpy() for axis in "xyz"])
    is_own_cell = table["own"].to_numpy()

    neighbour_counts = np.zeros(values.shape, np.int64)
    medians = np.empty(values.shape)
    stack = [
        _Neighbourhood(
            np.unique(city_idx[is_own_cell]),
            np.arange(len(values)),
            values[:0],
            neighbour_counts[0].copy(),
        )
    ]
    while stack:
        node = stack.pop()
        num_values = (
            len(node.centres) * (len(node.rim) + len(node.common)) * values.shape[1]
        )
        if num_values <= _VALUES_PER_BATCH or len(node.centres) == 1:
            neighbour_counts[node.centres], medians[node.centres] = (
                _compute_centre_medians(node, sites, values, chord_km)
            )
        else:
            centre_sites = sites[node.centres]
            sorted_centres = node.centres[
                np.argsort(centre_sites[:, np.ptp(centre_sites, axis=0).argmax()])
            ]
            children = (
                node._replace(centres=half)
                for half in np.array_split(sorted_centres, 2)
            )
            stack += [
                _prune_neighbourhood(child, sites, values, chord_km)
                for child in children
            ]

    output_mask = is_own_cell & (neighbour_counts[city_idx, hour_idx] > 0)
    output_idx = city_idx[output_mask], hour_idx[output_mask]
    result = table.select(["city", "hour_start", "value"]).filter(output_mask)
    result = result.append_column("neighbours", pa.array(neighbour_counts[output_idx]))
    return result.append_column("median", pa.array(medians[output_idx]))


def _prune_neighbourhood(
    node: _Neighbourhood, sites: np.ndarray, values: np.ndarray, chord_km: float
) -> _Neighbourhood:
    """Resolve ``rim`` cities in range of all or none of the centres' box, then trim ``common``."""
    below = sites[node.centres].min(axis=0) - sites[node.rim]
    above = sites[node.rim] - sites[node.centres].max(axis=0)
    covers_box = _l2_norm(np.minimum(below, above)) <= chord_km
    candidates = node.rim[
        ~covers_box & (_l2_norm(np.maximum(below, above).clip(0)) <= chord_km)
    ]
    common = np.sort(np.vstack([node.common, values[node.rim[covers_box]]]), axis=0)
    # Each candidate can shift the median by half a rank, and three middle values are required.
    counts = (~np.isnan(common)).sum(axis=0)
    trim_counts = (counts - len(candidates) - 3).clip(0) // 2
    ranks = trim_counts + np.arange((counts - 2 * trim_counts).max())[:, None]
    middle_values = np.take_along_axis(common, ranks.clip(max=len(common) - 1), axis=0)
    middle_values[ranks >= counts - trim_counts] = np.nan
    return _Neighbourhood(
        node.centres, candidates, middle_values, node.omitted + 2 * trim_counts
    )


def _compute_centre_medians(
    node: _Neighbourhood, sites: np.ndarray, values: np.ndarray, chord_km: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the neighbour count and median per centre and hour, excluding the centre itself."""
    in_range = _l2_norm(sites[node.centres, None] - sites[node.rim]) <= chord_km
    common = np.broadcast_to(node.common.T, (len(node.centres), *node.common.T.shape))
    nearby_values = np.dstack(
        [common, np.where(in_range[:, None], values[node.rim].T, np.nan)]
    )
    nearby_values.sort()
    counts = (~np.isnan(nearby_values)).sum(axis=2)
    centre_values = values[node.centres]
    middle_idx = (counts[..., None] // 2 + [-1, 0, 1]).clip(
        0, nearby_values.shape[2] - 1
    )
    first, second, third = np.take_along_axis(
        nearby_values, middle_idx, axis=2
    ).transpose(2, 0, 1)
    # Excluding the centre's own value shifts all subsequent values down one rank.
    lower = np.where(first < centre_values, first, second)
    upper = np.where(second < centre_values, second, third)
    return counts + node.omitted - 1, np.where(
        counts % 2 == 0, lower, (lower + upper) / 2
    )


def _l2_norm(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))
