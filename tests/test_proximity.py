"""Test grid searches against an all-pairs search, and connected components against set unions."""

from random import Random

import pytest

from barolake.catalog import QUERIES
from barolake.equivalent_sql import load_statement
from barolake.functions.times import HOUR
from barolake.operators.components import connected_components
from barolake.operators.medians import compute_neighbour_medians
from barolake.operators.proximity import get_city_sites
from barolake.session import setting
from barolake.sources.dataset import Dataset
from tests.building import utc_time, make_gold_row, make_location, write_lake
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.watching import rows_shuffled

# (latitude, longitude, spread in degrees, city count). The clusters cover a single point, a town,
# a region, the date line and both poles.
LOCATION_CLUSTERS = [
    (48.0, 11.0, 0, 30),
    (48.1, 11.1, 0.01, 90),
    (48.4, 11.0, 0.8, 60),
    (0.0, 180.0, 0.7, 40),
    (89.7, 0.0, 180, 20),
    (-89.7, 0.0, 180, 20),
]


def make_clustered_locations(rng, clusters):
    locations = []
    for center_lat, center_lon, spread, count in clusters:
        for _ in range(count):
            lat = center_lat + rng.uniform(-1, 1) * min(spread, 90 - abs(center_lat))
            lon = (center_lon + rng.uniform(-spread, spread) + 180) % 360 - 180
            locations.append(
                make_location(len(locations), f"c{rng.random():.9f}", lat, lon)
            )
    return locations


@pytest.fixture(scope="module")
def crowded_lake(tmp_path_factory):
    rng = Random(1)
    locations = make_clustered_locations(rng, LOCATION_CLUSTERS)
    gold_rows = [
        make_gold_row(
            location["name"],
            utc_time("00:00") + hour * HOUR,
            float(rng.randrange(15)),
            total_precipitation_mm=float(rng.random() < 0.04),
        )
        for location in locations
        for hour in rng.sample(range(30), 24)
    ]
    return write_lake(
        tmp_path_factory.mktemp("crowded"), locations=locations, gold_hours=gold_rows
    ).root


@pytest.mark.parametrize(
    "name", ["nearest_cities", "neighbour_temperature_check", "rain_systems"]
)
def test_grid_search_matches_all_pairs_search(spark, crowded_lake, name):
    assert_matches_sql(
        QUERIES[name](spark, crowded_lake), crowded_lake, load_statement(name)
    )


@pytest.mark.parametrize("readings_at_once", [1, 700])
def test_splitting_dense_day_preserves_medians(
    at_scale, crowded_lake, readings_at_once
):
    lake = Dataset(at_scale, crowded_lake)
    readings = lake.gold.selectExpr("city", "hour_start", "avg_temperature_c AS value")
    cities = get_city_sites(lake.locations)
    expected = compute_neighbour_medians(readings, cities, 50.0).collect()
    actual = compute_neighbour_medians(
        readings, cities, 50.0, readings_at_once
    ).collect()
    assert expected and sorted(actual) == sorted(expected)


def make_gold_rows(locations, hours):
    rng = Random(2)
    return [
        make_gold_row(
            location["name"],
            utc_time("00:00") + hour * HOUR,
            value,
            total_precipitation_mm=1.0,
        )
        for location in locations
        for hour in range(hours)
        if (value := round(rng.uniform(-10, 30), 1)) > -5
    ]


@pytest.mark.parametrize(
    ("name", "groups"),
    [
        (
            "neighbour_temperature_check",
            [(48.0, 11.0, 0.5, 700), (48.2, 11.2, 0.001, 100)],
        ),
        # The two clusters' bounding boxes are within 50 km, but almost no cross-cluster pairs are.
        ("rain_systems", [(40.0, 30.0, 0.03, 400), (40.51, 30.0, 0.03, 400)]),
    ],
)
def test_shuffled_rows_scale_near_linearly_with_city_count_in_dense_regions(
    spark, tmp_path_factory, name, groups
):
    shuffle_counts = []
    for factor in (1, 2):
        locations = make_clustered_locations(
            Random(1), [(*group[:3], factor * group[3]) for group in groups]
        )
        folder = tmp_path_factory.mktemp("dense")
        root = write_lake(
            folder, locations=locations, gold_hours=make_gold_rows(locations, hours=2)
        ).root
        with rows_shuffled(spark) as get_shuffle_count:
            assert_matches_sql(QUERIES[name](spark, root), root, load_statement(name))
        shuffle_counts.append(get_shuffle_count())
    assert 0 < shuffle_counts[1] < 2.5 * shuffle_counts[0]


@pytest.mark.parametrize("edges_per_batch", ["1", "10000"])
def test_connected_components_on_chain_star_and_random_edges(spark, edges_per_batch):
    rng = Random(1)
    edges = [(node, node + 1) for node in range(400)]
    edges += [(1000, leaf) for leaf in range(1000, 1200)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = expected[a] | expected[b]
        expected |= dict.fromkeys(merged, merged)

    with setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_batch
    ):
        labels = collect_sorted_rows(
            connected_components(spark.createDataFrame(edges, "a long, b long"))
        )
    assert sorted(node for node, _ in labels) == sorted(expected)
    assert all(component in expected[node] for node, component in labels)
    assert len({component for _, component in labels}) == len(set(expected.values()))
