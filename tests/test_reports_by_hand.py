"""Edge-case tests for each report, using small inputs and hand-calculated expected results."""

import math
from datetime import date

from tests.building import (
    TODAY,
    utc_time,
    make_gold_row,
    make_location,
    make_observation,
)
from tests.comparing import assert_rows, collect_rows

MONTH = date(2026, 9, 1)
KM_PER_DEGREE = 6371 * math.pi / 180


def nth_hour(n, day=0):
    return utc_time(f"{n % 24:02}:00", day + n // 24)


def nth_day(n):
    return utc_time("00:00", n).date()


def make_rain_row(city, hour_start, precipitation_mm):
    return make_gold_row(city, hour_start, total_precipitation_mm=precipitation_mm)


def test_coverage_counts_city_hours_and_sorts_by_code_point(query_on):
    gold = [
        make_gold_row(city, nth_hour(n), None, records_count=4)
        for n, city in enumerate("ébaZb")
    ]
    assert_rows(
        query_on("gold_coverage", gold_hours=gold), (nth_hour(0), nth_hour(4), 5)
    )
    assert collect_rows(query_on("gold_coverage_by_city", gold_hours=gold)) == [
        ("Z", nth_hour(3), nth_hour(3), 1),
        ("a", nth_hour(2), nth_hour(2), 1),
        ("b", nth_hour(1), nth_hour(4), 2),
        ("é", nth_hour(0), nth_hour(0), 1),
    ]


def test_temperature_evolution_uses_inclusive_date_range_and_sorts_by_city_and_hour(
    query_on,
):
    in_range = [("a", nth_hour(0, -1)), ("a", nth_hour(23, 1)), ("b", nth_hour(5))]
    gold = [
        make_gold_row(*key)
        for key in [("a", nth_hour(0, 2)), *reversed(in_range), ("a", nth_hour(23, -2))]
    ]
    result = query_on("temperature_evolution", gold_hours=gold)
    assert collect_rows(result, "city", "hour_start") == in_range


def test_temperature_comparison_orders_cities_by_coverage(query_on):
    gold = [
        make_gold_row("b", nth_hour(1), 1.0),
        make_gold_row("b", nth_hour(2), 4.0, records_count=9),
    ]
    result = query_on(
        "temperature_comparison",
        gold_hours=[*gold, make_gold_row("a", nth_hour(1), 7.0)],
    )
    assert_rows(result, (TODAY, "b", "a", None, None, None, 2.5, 7.0, None, None, None))


def test_daily_aggregates_ignore_nulls_and_weight_hours_equally(query_on):
    columns = (
        "avg_humidity_pct",
        "total_precipitation_mm",
        "avg_wind_speed_kmh",
        "max_wind_speed_kmh",
    )
    gold = [
        make_gold_row(
            "a", nth_hour(n), records_count=n + 1, **dict.fromkeys(columns, value)
        )
        for n, value in [(0, 10.0), (5, None), (23, 40.0), (24, None)]
    ]
    expected = {
        "humidity_daily": [(25.0, 2), (None, 0)],
        "precipitation_daily": [(50.0, 2), (0.0, 0)],
        "wind_daily": [(25.0, 40.0), (None, None)],
    }
    for name, (today, tomorrow) in expected.items():
        assert_rows(
            query_on(name, gold_hours=gold),
            ("a", TODAY, *today),
            ("a", nth_day(1), *tomorrow),
        )


def test_weeks_start_on_monday_and_can_span_months(query_on):
    gold = [
        make_gold_row("a", nth_hour(0, n), value)
        for n, value in [(-3, 1.0), (-2, 3.0), (0, 7.0)]
    ]
    assert_rows(
        query_on("historical_trend", gold_hours=gold),
        ("week", "a", date(2026, 8, 24), 1.0, 1.0, 1.0, 0.0, 1),
        ("week", "a", date(2026, 8, 31), 5.0, 3.0, 7.0, 0.0, 2),
        ("month", "a", date(2026, 8, 1), 2.0, 1.0, 3.0, 0.0, 2),
        ("month", "a", MONTH, 7.0, 7.0, 7.0, 0.0, 1),
    )


def test_daily_extremes_rank_top_ten_cities_and_break_ties_by_name(query_on):
    temperatures = dict(
        zip("abcdefghijkl", [5.0] * 9 + [-100.0, 70.0, 70.1], strict=True)
    )
    gold = [
        make_gold_row(city, nth_hour(0), value) for city, value in temperatures.items()
    ]
    ranked = query_on("daily_city_extremes", gold_hours=gold).orderBy("kind", "place")
    assert (
        "".join(city for (city,) in collect_rows(ranked, "city"))
        == "jabcdefghi" + "kabcdefghi"
    )


def test_daily_conditions_use_most_frequent_weather_code_and_break_ties_by_severity(
    query_on,
):
    columns = (
        "apparent_temperature_c",
        "rain_mm",
        "cloud_cover_pct",
        "surface_pressure_hpa",
    )
    silver = [
        make_observation(
            "a", nth_hour(1), weather_code=code, **dict.fromkeys(columns, value)
        )
        for code, value in [(1, 1.0), (1, 2.0), (61, 6.0), (61, math.inf), (95, None)]
    ]
    result = query_on("daily_conditions", silver_live=silver)
    assert_rows(result, ("a", TODAY, 5, 61.0, 1.0, 6.0, 9.0, 3.0, 3.0))


def test_wind_rose_assigns_boundary_directions_to_clockwise_sector(query_on):
    winds = [
        (348.75, 1),
        (360, 2),
        (11.24, 6),
        (11.25, 4),
        (348.74, 5),
        (90, 0),
        (360.1, 9),
    ]
    silver = [
        make_observation(
            "a", nth_hour(1), wind_direction_deg=direction, wind_speed_kmh=speed
        )
        for direction, speed in winds
    ]
    assert_rows(
        query_on("wind_rose", silver_live=silver),
        ("a", 0, 3, 0.6, 3.0, 6.0),
        ("a", 1, 1, 0.2, 4.0, 4.0),
        ("a", 15, 1, 0.2, 5.0, 5.0),
    )


def test_diurnal_profile_uses_exact_median_and_sample_stddev(query_on):
    gold = [
        make_gold_row("a", nth_hour(6, n), value)
        for n, value in enumerate([1.0, 1.0, 3.0, 7.0, 99.0])
    ]
    result = query_on(
        "diurnal_profile", gold_hours=[*gold, make_gold_row("a", nth_hour(7), 5.0)]
    )
    assert_rows(
        result, ("a", 6, 4, 3.0, 2.0, math.sqrt(8)), ("a", 7, 1, 5.0, 5.0, None)
    )


def test_degree_days_use_daily_mean_temperature(query_on):
    gold = [
        make_gold_row("a", nth_hour(n), t)
        for n, t in [(0, 10.0), (1, 20.0), (24, 18.0), (48, 20.5)]
    ]
    assert_rows(query_on("degree_days", gold_hours=gold), ("a", MONTH, 3, 3.0, 2.5))


def test_temperature_trend_requires_eighteen_hours_per_day_and_accounts_for_date_gaps(
    query_on,
):
    days = [(0, 18, 10.0), (1, 17, 50.0), (4, 24, 12.0)]
    gold = [
        make_gold_row("a", nth_hour(n, day), value)
        for day, hours, value in days
        for n in range(hours)
    ]
    assert_rows(
        query_on("temperature_trend", gold_hours=gold),
        ("a", 2, TODAY, nth_day(4), 11.0, 0.5),
    )


def test_rolling_24h_window_excludes_same_hour_of_previous_day(query_on):
    gold = [
        make_gold_row(
            "a",
            nth_hour(n),
            value,
            total_precipitation_mm=value,
            max_wind_speed_kmh=value,
        )
        for n, value in [(0, 8.0), (23, 2.0), (24, math.nan)]
    ]
    assert_rows(
        query_on("rolling_24h", gold_hours=gold),
        ("a", nth_hour(0), 1, 8.0, 8.0, 8.0),
        ("a", nth_hour(23), 2, 5.0, 10.0, 8.0),
        ("a", nth_hour(24), 2, 2.0, 2.0, 2.0),
    )


def test_anomaly_requires_seven_of_last_thirty_days_and_abs_z_score_above_three(
    query_on,
):
    baseline = {
        -31: 60.0,
        -30: 9.0,
        -6: 9.0,
        -5: 9.0,
        -4: 10.0,
        -3: 11.0,
        -2: 11.0,
        -1: 11.0,
    }
    gold = [
        make_gold_row(city, nth_hour(6, n), value)
        for city in "ab"
        for n, value in baseline.items()
    ]
    gold += [
        make_gold_row("c", nth_hour(6, n), value)
        for n, value in baseline.items()
        if n > -30
    ]
    gold += [
        make_gold_row(city, nth_hour(6), value)
        for city, value in zip("abc", [13.0, 6.9, 50.0])
    ]
    result = query_on("temperature_anomalies", gold_hours=gold).filter(
        f"hour_start >= '{TODAY}'"
    )
    assert_rows(
        result,
        ("a", nth_hour(6), 13.0, 10.0, 3.0, False),
        ("b", nth_hour(6), 6.9, 10.0, -3.1, True),
    )


def test_rain_spell_spans_midnight_and_ends_at_dry_or_missing_hour(query_on):
    rain_by_hour = {22: 1.0, 23: 3.0, 24: 3.0, 25: 0.0, 26: 2.0, 28: 4.0}
    assert_rows(
        query_on(
            "rain_spells",
            gold_hours=[
                make_rain_row("a", nth_hour(n), mm) for n, mm in rain_by_hour.items()
            ],
        ),
        ("a", nth_hour(22), nth_hour(24), 3, 7.0, 3.0, nth_hour(23)),
        ("a", nth_hour(26), nth_hour(26), 1, 2.0, 2.0, nth_hour(26)),
        ("a", nth_hour(28), nth_hour(28), 1, 4.0, 4.0, nth_hour(28)),
    )


def test_interpolates_only_between_readings_at_most_seven_hours_apart(query_on):
    gold = [
        make_gold_row("a", nth_hour(n), t)
        for n, t in [(0, 0.0), (3, 99.0), (7, 14.0), (15, 0.0)]
    ]
    interpolated = [("a", nth_hour(n), 2.0 * n, 0 < n < 7) for n in range(8)]
    assert_rows(
        query_on("gap_interpolation", gold_hours=gold),
        *interpolated,
        ("a", nth_hour(15), 0.0, False),
    )


def test_grid_floors_coordinates_and_weights_cities_equally(query_on):
    locations = [
        make_location(1, "a", -0.1, 5.0),
        make_location(2, "b", -1.0, 5.9),
        make_location(3, "a", 40.0),
    ]
    gold = [make_rain_row("a", nth_hour(n), 2.0) for n in range(3)] + [
        make_gold_row("b", nth_hour(0), 10.0)
    ]
    result = query_on("grid_daily_weather", locations=locations, gold_hours=gold)
    assert_rows(result, (-1, 5, TODAY, 2, 15.0, 3.0, 6.0))


def test_nearest_cities_match_across_date_line_within_100_km(query_on):
    locations = [make_location(1, "a", 0.0, 179.9), make_location(2, "b", 0.0, -179.21)]
    result = query_on(
        "nearest_cities", locations=[*locations, make_location(3, "c", 0.0, 179.0)]
    )
    assert_rows(
        result, ("a", 1, "b", 0.89 * KM_PER_DEGREE), ("b", 1, "a", 0.89 * KM_PER_DEGREE)
    )


def test_gap_fill_uses_neighbours_with_24_overlapping_hours(query_on):
    distances = {"a": 0.0, "b": 0.5, "c": 2.0, "d": 3.0}
    locations = [
        make_location(ord(city), city, 0.0, km / KM_PER_DEGREE)
        for city, km in distances.items()
    ]
    baselines = {"a": (10.0, 0), "b": (12.0, -1), "c": (7.0, 0), "d": (0.0, 1)}
    gold = [
        make_gold_row(c, nth_hour(n), t)
        for c, (t, start) in baselines.items()
        for n in range(start, 24)
    ]
    gold += [make_gold_row(city, nth_hour(30), 22.0) for city in "bcd"]
    # The neighbour estimates are 20 from b (weight 1) and 25 from c (weight 0.25).
    result = query_on("neighbour_gap_fill", locations=locations, gold_hours=gold)
    assert_rows(result, ("a", nth_hour(30), 21.0, 2))


def test_climate_indices_at_thresholds_and_across_month_boundary(query_on):
    days = {
        -3: (0.0, 9.0),
        -2: (-0.1, 0.0),
        -1: (20.0, 0.9),
        0: (25.0, 0.0),
        1: (25.1, 1.0),
    }
    days |= {2: (5.0, 0.0), 3: (5.0, 0.0), 4: (5.0, 0.0)}
    gold = [
        make_gold_row(
            "a",
            nth_hour(n, day),
            temperature,
            total_precipitation_mm=rain_mm * (n == 0),
        )
        for day, (temperature, rain_mm) in days.items()
        for n in range(17 if day == 3 else 18)
    ]
    assert_rows(
        query_on("climate_indices", gold_hours=gold),
        ("a", date(2026, 8, 1), 2, 1, 0, 0, 1, 1, None),
        ("a", MONTH, 5, 0, 2, 1, 1, 2, 10.9),
    )
