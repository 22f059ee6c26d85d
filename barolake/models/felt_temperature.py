"""Imputation of missing apparent temperature from temperature, humidity and wind speed.

Humid air feels warmer and wind feels colder, so the model is linear in vapour pressure and wind.
"""

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, percentile_approx, sqrt

from barolake.functions.measures import finite_or_null, is_finite, is_valid_temperature
from barolake.models.training import (
    ErrorMetrics,
    assemble_features,
    fit_huber,
    evaluate_errors,
)

_INPUT_COLUMNS = ("temperature_c", "relative_humidity_pct", "wind_speed_kmh")
# Wind chill saturates. At this speed, the effective wind speed is half the measured value.
_HALF_EFFECT_KMH = 500.0
# Residual clipping threshold for each fitting iteration, in degrees Celsius.
_HUBER_THRESHOLDS_C = (16.0, 4.0, 1.0, 1.0)


def _filter_valid_observations(silver: DataFrame) -> DataFrame:
    return silver.filter(
        is_valid_temperature("temperature_c")
        & col("relative_humidity_pct").between(0, 100)
        & is_finite("wind_speed_kmh")
        & (col("wind_speed_kmh") >= 0)
    )


def _build_features() -> list[Column]:
    temperature = col("temperature_c")
    wind_speed = col("wind_speed_kmh")
    effective_wind = wind_speed / (1 + wind_speed / _HALF_EFFECT_KMH)
    # Saturation vapour pressure in hPa, using the Magnus formula.
    saturation_hpa = 6.112 * exp(17.62 * temperature / (243.12 + temperature))
    return [
        temperature,
        saturation_hpa * col("relative_humidity_pct") / 100,
        effective_wind,
        sqrt(effective_wind),
    ]


def score(silver: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Score valid rows. ``filled_c`` is the measured value if finite, otherwise ``predicted_c``."""
    scored = model.transform(
        _filter_valid_observations(silver).withColumn(
            "features", assemble_features(_build_features())
        )
    )
    predicted = col("temperature_c") + col("prediction")
    return scored.select(
        "event_id",
        "city",
        "observed_at",
        *_INPUT_COLUMNS,
        "apparent_temperature_c",
        predicted.alias("predicted_c"),
        coalesce(finite_or_null("apparent_temperature_c"), predicted).alias("filled_c"),
    )


def train(
    history: DataFrame, live: DataFrame, model_path: str
) -> tuple[DataFrame, ErrorMetrics]:
    """Fit on all valid backfilled rows, save the model, then score and evaluate the live rows.

    Huber loss keeps outliers from dominating the fit, so they do not need to be filtered out.
    """
    actual = finite_or_null("apparent_temperature_c")
    features = _build_features()
    examples = (
        _filter_valid_observations(history)
        .filter(actual.isNotNull())
        .withColumns(
            {
                "features": assemble_features(features),
                "label": actual - col("temperature_c"),
            }
        )
    )
    model = fit_huber(examples, len(features), _HUBER_THRESHOLDS_C, model_path)
    imputed = score(live, model)
    error_exprs = [
        percentile_approx(F.abs(col(prediction_col) - actual), 0.5)
        for prediction_col in ("predicted_c", "temperature_c")
    ]
    return imputed, evaluate_errors(imputed, "median absolute error", *error_exprs)
