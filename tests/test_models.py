"""Check that the models beat their baselines on held-out data without leaking future data."""

import math
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod, when

from barolake import schemas
from barolake.catalog import QUERIES
from barolake.functions.times import DAY, HOUR
from barolake.models import clusters, faults, felt_temperature, rain, temperature
from barolake.reports.series import hourly_temperatures
from barolake.sources.dataset import Dataset
from tests.building import utc_time, create_df, make_gold_row
from tests.comparing import assert_same_rows, collect_sorted_rows

CUTOFF = datetime(2026, 9, 1, tzinfo=UTC)
PREDICTION_COLUMNS = {
    "temperature_forecast": "predicted_c",
    "temperature_outlook": "predicted_c",
    "rain_next_hour": "probability",
    "apparent_temperature_model": "predicted_c",
    "climate_clusters": "cluster",
    "observation_anomaly_model": "anomaly_score",
}


@pytest.fixture(scope="module")
def data(spark, sample_lake):
    return Dataset(spark, sample_lake)


@pytest.fixture
def model_path(tmp_path):
    return f"{tmp_path}/model"


def index_by_city_hour(df, column):
    return {
        (city, hour): value
        for city, hour, value in collect_sorted_rows(df, "city", "hour_start", column)
    }


def is_finite(value):
    return value is not None and math.isfinite(value)


def test_temperature_forecast_beats_persistence_baseline(data, model_path):
    forecasts_df, errors = temperature.train(data.gold, CUTOFF, model_path)
    rows = collect_sorted_rows(forecasts_df)
    valid_df = data.gold.filter("avg_temperature_c BETWEEN -100 AND 70")
    observed = index_by_city_hour(valid_df, "avg_temperature_c")
    expected = [
        (city, hour, value, observed[city, hour - 3 * HOUR])
        for (city, hour), value in observed.items()
        if hour >= CUTOFF and (city, hour - 3 * HOUR) in observed
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert errors.model == pytest.approx(
        np.mean([abs(row[4] - row[2]) for row in rows])
    )
    assert len(rows) > 1000 and errors.model <= 0.8 * errors.baseline


def test_outlook_matches_backtest_without_future_data(data, model_path):
    forecasts_df, _ = temperature.train(data.gold, CUTOFF, model_path)
    history_df = data.gold.filter(col("hour_start") < CUTOFF + DAY)
    outlook_df = temperature.forecast_next_hours(
        history_df, LinearRegressionModel.load(model_path)
    )
    predicted, backtest = (
        index_by_city_hour(df, "predicted_c") for df in (outlook_df, forecasts_df)
    )
    latest_hours = collect_sorted_rows(
        hourly_temperatures(history_df).groupBy("city").agg(F.max("hour_start"))
    )
    expected_keys = {
        (city, hour + horizon * HOUR)
        for city, hour in latest_hours
        for horizon in (1, 2, 3)
    }
    assert predicted.keys() == expected_keys and outlook_df.count() == len(
        expected_keys
    )
    common_keys = {
        (city, hour + 3 * HOUR) for city, hour in latest_hours
    } & backtest.keys()
    assert len(common_keys) > 20
    assert all(predicted[key] == pytest.approx(backtest[key]) for key in common_keys)

    actual = index_by_city_hour(forecasts_df, "actual_c")
    baseline = index_by_city_hour(outlook_df, "baseline_c")
    for horizon in (1, 2):
        keys = {
            (city, hour + horizon * HOUR) for city, hour in latest_hours
        } & actual.keys()
        error_reductions = [
            abs(baseline[key] - actual[key]) - abs(predicted[key] - actual[key])
            for key in keys
        ]
        assert sum(error_reductions) > 0


def test_rain_model_beats_base_rate_without_future_data(data, model_path):
    forecasts_df, errors = rain.train(data.gold, CUTOFF, model_path)
    precipitation = index_by_city_hour(data.gold, "total_precipitation_mm")
    assert index_by_city_hour(forecasts_df, "wet_next_hour") == {
        (city, hour): precipitation[city, hour + HOUR] > 0
        for city, hour in precipitation
        if hour >= CUTOFF and is_finite(precipitation.get((city, hour + HOUR)))
    }
    assert errors.model <= 0.8 * errors.baseline

    as_of = CUTOFF + DAY
    examples_df = rain.build_rain_examples(data.gold.filter(col("hour_start") <= as_of))
    predicted = index_by_city_hour(
        rain.score(examples_df, LogisticRegressionModel.load(model_path)), "probability"
    )
    backtest = index_by_city_hour(
        forecasts_df.filter(col("hour_start") == as_of), "probability"
    )
    assert backtest and backtest.items() <= predicted.items()


@pytest.mark.parametrize("name", PREDICTION_COLUMNS)
def test_models_run_after_session_uses_observation_api(spark, sample_lake, name):
    spark.range(1).observe(Observation(), count("*")).collect()
    assert QUERIES[name](spark, sample_lake).select(PREDICTION_COLUMNS[name]).collect()


def test_apparent_temperature_model_beats_baseline_and_imputes_only_missing_values(
    data, model_path
):
    imputed_df, errors = felt_temperature.train(
        data.silver_history, data.silver_live, model_path
    )
    assert errors.model <= 0.5 * errors.baseline
    rows = collect_sorted_rows(
        imputed_df, "apparent_temperature_c", "predicted_c", "filled_c"
    )
    assert not all(is_finite(measured) for measured, _, _ in rows)
    assert all(
        imputed == (measured if is_finite(measured) else predicted)
        for measured, predicted, imputed in rows
    )

    masked_df = data.silver_live.withColumn("apparent_temperature_c", lit(math.nan))
    scored_df = felt_temperature.score(
        masked_df, LinearRegressionModel.load(model_path)
    )
    assert collect_sorted_rows(scored_df, "filled_c") == collect_sorted_rows(
        imputed_df, "predicted_c"
    )


def test_apparent_temperature_model_is_robust_to_training_outliers(data, model_path):
    # The outliers are synthetic.
    bucket = pmod(F.hash("event_id"), lit(50))
    corrupted_df = data.silver_history.withColumns(
        {
            column: when(bucket == index, 1e308).otherwise(col(column))
            for index, column in enumerate(["apparent_temperature_c", "wind_speed_kmh"])
        }
    )
    _, errors = felt_temperature.train(corrupted_df, data.silver_live, model_path)
    assert errors.model <= 0.5 * errors.baseline


def test_climate_clusters_are_compact_and_centroids_are_saved(spark, data, model_path):
    rows = collect_sorted_rows(clusters.cluster_cities(data.gold, model_path))
    features = np.array([row[1:5] for row in rows])
    labels = np.array([row[5] for row in rows])
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [scaled_features[labels == label].mean(axis=0) for label in range(4)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.95
    assert (
        squared_distances[np.arange(len(rows)), labels].sum()
        <= 0.7 * (scaled_features**2).sum()
    )
    features_by_cluster = [features[labels == label] for label in range(4)]
    expected = [
        (label, *members.mean(axis=0).tolist(), len(members))
        for label, members in enumerate(features_by_cluster)
    ]
    assert_same_rows(collect_sorted_rows(spark.read.parquet(model_path)), expected)


@pytest.mark.parametrize("temperatures", [[5.0], [5.0, 5.0, 5.0], [5.0, 5.0, 25.0]])
def test_cities_with_equal_means_share_a_cluster(spark, model_path, temperatures):
    shared_fields = {
        "avg_humidity_pct": 0.1,
        "total_precipitation_mm": 0.0,
        "avg_wind_speed_kmh": 3.0,
    }
    gold_rows = [
        make_gold_row(str(n), utc_time("00:00"), value, **shared_fields)
        for n, value in enumerate(temperatures)
    ]
    clustered_df = clusters.cluster_cities(
        create_df(spark, schemas.GOLD, gold_rows), model_path
    )
    assignments = set(
        collect_sorted_rows(clustered_df, "mean_temperature_c", "cluster")
    )
    assert (
        len(assignments)
        == len({label for _, label in assignments})
        == len(set(temperatures))
    )


@pytest.mark.parametrize("percent_missing", [0, 60])
def test_fault_model_detects_anomalies_that_pass_range_checks(data, percent_missing):
    is_live = col("source") == "live"
    column = "apparent_temperature_c"
    masked_col = when(
        pmod(F.hash("event_id"), lit(100)) >= percent_missing, col(column)
    )
    regimes = faults.learn_regimes(
        data.silver.filter(~is_live).withColumn(column, masked_col)
    )
    holdout_df = data.silver.filter(is_live).dropna(subset=schemas.MEASURES)

    def compute_flag_rate(df, condition):
        return (
            faults.score(df, regimes).agg(count_if(condition) / count("*")).first()[0]
        )

    # The anomaly is synthetic.
    corrupted_df = holdout_df.withColumn(
        "apparent_temperature_c", col("apparent_temperature_c") + 20
    )
    is_temperature_suspect = col("suspect_measure").isin(
        "apparent_temperature_c", "temperature_c"
    )
    assert compute_flag_rate(holdout_df, "anomalous") < 0.03
    assert compute_flag_rate(corrupted_df, is_temperature_suspect) > 0.95


@pytest.mark.parametrize("name", PREDICTION_COLUMNS)
def test_predictions_are_finite_on_edge_case_rows(spark, awkward_lake, name):
    predictions = collect_sorted_rows(
        QUERIES[name](spark, awkward_lake), PREDICTION_COLUMNS[name]
    )
    assert predictions and all(is_finite(value) for (value,) in predictions)


@pytest.mark.parametrize("name", PREDICTION_COLUMNS)
def test_empty_lake_produces_no_predictions(spark, empty_lake, name):
    assert QUERIES[name](spark, empty_lake).isEmpty()
