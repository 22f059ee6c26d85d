"""Logistic regression for next-hour precipitation probability, based on a city's last two hours."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, log1p, rint

from barolake.frames import materialize
from barolake.functions.measures import clamp, finite_or_null
from barolake.functions.times import HOUR, to_micros
from barolake.models.training import (
    L2_PENALTY,
    ErrorMetrics,
    assemble_features,
    evaluate_errors,
    save_model,
    add_prior_examples,
)
from barolake.operators.sequences import (
    HOURLY_SLICE_WIDTH,
    OWN,
    assign_overlapping_slices,
    sliced_window,
)


def build_rain_examples(gold: DataFrame) -> DataFrame:
    """Build one example per city and hour with current and lagged precipitation and humidity.

    ``wet_next_hour`` is the label. It is null if the next hour has no precipitation value.
    """
    hourly = gold.select(
        "city",
        "hour_start",
        clamp(finite_or_null("total_precipitation_mm"), 0.0, 500.0).alias("amount"),
        clamp(finite_or_null("avg_humidity_pct"), 0.0, 100.0).alias("humidity"),
    )

    def value_at_offset(column: str, offset_hours: int) -> Column:
        offset_micros = offset_hours * to_micros(HOUR)
        return F.max(column).over(
            sliced_window("hour_start", "city").rangeBetween(
                offset_micros, offset_micros
            )
        )

    window_columns = {
        "amount_before": value_at_offset("amount", -1),
        "humidity_before": value_at_offset("humidity", -1),
        "wet_next_hour": value_at_offset("amount", 1) > 0,
    }
    sliced = assign_overlapping_slices(
        hourly, "hour_start", HOUR, HOURLY_SLICE_WIDTH, lookahead=HOUR
    )
    return (
        sliced.withColumns(window_columns)
        .filter(OWN)
        .select(*hourly.columns, *window_columns)
    )


def _build_features() -> dict[str, Column]:
    """Build boolean and bounded, discretised features to limit the number of distinct combinations."""
    return {
        "is_wet": col("amount") > 0,
        "intensity": rint(4 * log1p("amount")) / 4,
        "is_unknown": col("amount").isNull(),
        "was_wet": col("amount_before") > 0,
        "moisture": rint((col("humidity") - 70) / 2) / 5,
        "moistening": rint((col("humidity") - col("humidity_before")) / 2) / 5,
    }


def score(examples: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Predict the precipitation ``probability`` for each row from ``build_rain_examples``."""
    scored = model.transform(
        examples.withColumn("features", assemble_features(_build_features().values()))
    )
    rain_probability = vector_to_array(col("probability"))[1].alias("probability")
    return scored.select("city", "hour_start", "wet_next_hour", rain_probability)


def train(
    gold: DataFrame, cutoff: datetime, model_path: str
) -> tuple[DataFrame, ErrorMetrics]:
    """Fit on labels known before ``cutoff``, save the model, and evaluate from ``cutoff`` onwards.

    Identical examples are aggregated into weighted rows in one pass, so solver cost does not grow
    with the Gold table.
    """
    examples = materialize(
        build_rain_examples(gold).filter(col("wet_next_hour").isNotNull())
    )
    label = col("wet_next_hour").cast("double")
    features = _build_features()
    weighted_examples = materialize(
        examples.filter(col("hour_start") < cutoff - HOUR)
        .withColumns({**features, "label": label})
        .groupBy(*features, "label")
        .agg(count("*").cast("double").alias("weight"))
    ).withColumn("features", assemble_features(map(col, features)))
    estimator = LogisticRegression(
        weightCol="weight", regParam=L2_PENALTY, maxIter=50, tol=1e-4
    )
    save_model(
        estimator.fit(add_prior_examples(weighted_examples, len(features), [0.0, 1.0])),
        model_path,
    )
    # Reload to drop the training summary, whose SparkSession reference can break task serialization.
    model = LogisticRegressionModel.load(model_path)

    (base_rate,) = weighted_examples.agg(
        F.sum(col("label") * col("weight")) / F.sum("weight")
    ).first()
    forecasts = score(examples.filter(col("hour_start") >= cutoff), model)
    error_exprs = [
        avg((prediction - label) ** 2)
        for prediction in (col("probability"), lit(base_rate))
    ]
    return forecasts, evaluate_errors(forecasts, "mean squared error", *error_exprs)
