"""Three-hour-ahead temperature forecasting for each city.

All cities share one linear model. It predicts the change from the last known temperature, mainly
from the city's average change at that time of day. For cities without enough history for that
average, it extrapolates the trend of the last few hours.
"""

from datetime import datetime, timedelta

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    lit,
    make_dt_interval,
    sequence,
    when,
)

from barolake.frames import materialize
from barolake.functions.times import DAY, HOUR, to_micros, micros_since_midnight
from barolake.models.training import (
    ErrorMetrics,
    assemble_features,
    fit_least_squares,
    evaluate_errors,
)
from barolake.operators.joins import lookup_join
from barolake.operators.sequences import (
    HOURLY_SLICE_WIDTH,
    OWN,
    assign_overlapping_slices,
    sliced_window,
)
from barolake.reports.series import hourly_temperatures

FORECAST_HORIZON = 3 * HOUR
_CLIMATOLOGY_WINDOW = 10 * DAY
_TREND_HOURS = (1, 3, 6)
# History needed to compute the features, measured back from the last known hour.
_MAX_LOOKBACK = _CLIMATOLOGY_WINDOW + DAY


def build_forecast_examples(gold: DataFrame) -> DataFrame:
    """Build one example per city and target hour, with the features available three hours earlier.

    ``baseline_c`` is the temperature at the forecast origin. ``actual_c`` is the temperature at the
    target hour, or null if it is not yet in Gold.
    """
    city_window = sliced_window("known_at", "city")
    same_hour_window = sliced_window(
        "known_at", "city", micros_since_midnight("known_at")
    ).rangeBetween(-to_micros(_CLIMATOLOGY_WINDOW), -to_micros(DAY))

    def temperature_at_offset(offset: timedelta) -> Column:
        return F.max("baseline_c").over(
            city_window.rangeBetween(to_micros(offset), to_micros(offset))
        )

    baseline = col("baseline_c")
    actual = temperature_at_offset(FORECAST_HORIZON)
    trends = {
        f"trend_{hours}h": baseline - temperature_at_offset(-hours * HOUR)
        for hours in _TREND_HOURS
    }
    climatology = {
        f"usual_{name}": avg(name).over(same_hour_window)
        for name in ("change", "baseline_c", "trend_3h")
    }
    hourly = hourly_temperatures(gold).toDF("city", "known_at", "baseline_c")
    return (
        assign_overlapping_slices(
            hourly,
            "known_at",
            _MAX_LOOKBACK,
            4 * HOURLY_SLICE_WIDTH,
            lookahead=FORECAST_HORIZON,
        )
        .withColumns({"actual_c": actual, "change": actual - baseline, **trends})
        .withColumns(climatology)
        .filter(OWN)
        .withColumn("hour_start", col("known_at") + FORECAST_HORIZON)
        .select(
            "city",
            "hour_start",
            "actual_c",
            "baseline_c",
            "change",
            *trends,
            *climatology,
        )
    )


def _build_features() -> list[Column]:
    is_cold_start = col("usual_change").isNull()
    return [
        col("usual_change"),
        col("baseline_c") - col("usual_baseline_c"),
        col("trend_3h") - col("usual_trend_3h"),
        *[when(is_cold_start, col(f"trend_{hours}h")) for hours in _TREND_HOURS],
        *[when(~is_cold_start, col(f"trend_{hours}h")) for hours in _TREND_HOURS],
    ]


def fit(examples: DataFrame, model_path: str) -> LinearRegressionModel:
    """Fit on the labelled rows from ``build_forecast_examples`` and save the model."""
    features = _build_features()
    training_data = examples.filter(col("actual_c").isNotNull()).select(
        assemble_features(features).alias("features"), col("change").alias("label")
    )
    return fit_least_squares(training_data, len(features), model_path)


def score(examples: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Compute ``predicted_c`` for each row from ``build_forecast_examples``."""
    scored = model.transform(
        examples.withColumn("features", assemble_features(_build_features()))
    )
    predicted = (col("baseline_c") + col("prediction")).alias("predicted_c")
    return scored.select("city", "hour_start", "actual_c", "baseline_c", predicted)


def train(
    gold: DataFrame, cutoff: datetime, model_path: str
) -> tuple[DataFrame, ErrorMetrics]:
    """Fit on the hours before ``cutoff``, save the model, and evaluate from ``cutoff`` onwards."""
    examples = materialize(
        build_forecast_examples(gold).filter(col("actual_c").isNotNull())
    )
    model = fit(examples.filter(col("hour_start") < cutoff), model_path)
    forecasts = score(examples.filter(col("hour_start") >= cutoff), model)
    actual = col("actual_c")
    error_exprs = [
        avg(F.abs(col(prediction_col) - actual))
        for prediction_col in ("predicted_c", "baseline_c")
    ]
    return forecasts, evaluate_errors(forecasts, "mean absolute error", *error_exprs)


def forecast_next_hours(gold: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Forecast the three hours after each city's last valid temperature, using its recent history.

    The model predicts the third hour and the first two are linearly interpolated, so all three are
    based on the latest reading regardless of earlier gaps.
    """
    hourly = hourly_temperatures(gold)
    last_known = col("last_known")
    latest_hours = hourly.groupBy("city").agg(F.max("hour_start").alias("last_known"))
    recent = lookup_join(hourly, latest_hours, ["city"]).filter(
        col("hour_start") >= last_known - _MAX_LOOKBACK
    )
    steps = FORECAST_HORIZON // HOUR
    change = col("predicted_c") - col("baseline_c")
    return (
        lookup_join(
            score(build_forecast_examples(recent), model), latest_hours, ["city"]
        )
        .filter(col("hour_start") == last_known + FORECAST_HORIZON)
        .withColumn("step", explode(sequence(lit(1), lit(steps))))
        .select(
            "city",
            (last_known + make_dt_interval(hours="step")).alias("hour_start"),
            "baseline_c",
            (col("baseline_c") + change * col("step") / steps).alias("predicted_c"),
        )
    )
