"""Shared training and evaluation utilities for the supervised models."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit

from barolake.functions.measures import clamp

log = logging.getLogger(__name__)

# Just enough regularisation to keep the solution unique when features are constant or collinear.
L2_PENALTY = 1e-4


@dataclass(frozen=True)
class ErrorMetrics:
    """Model and baseline errors on the same rows. Both are None if there are no rows."""

    metric: str
    model: float | None
    baseline: float | None


def assemble_features(columns: Iterable[Column]) -> Column:
    """Assemble a feature vector, filling nulls with 0. Use features for which 0 is neutral."""
    return array_to_vector(
        array(*[coalesce(c.cast("double"), lit(0.0)) for c in columns])
    )


def add_prior_examples(
    examples: DataFrame, width: int, labels: Sequence[float]
) -> DataFrame:
    """Add one all-zero example per label as a prior, so training succeeds on an empty data lake."""
    prior = examples.sparkSession.range(1, numPartitions=1).select(
        assemble_features([lit(0.0)] * width).alias("features"),
        explode(lit(list(labels))).alias("label"),
        lit(1.0).alias("weight"),
    )
    common_columns = [name for name in prior.columns if name in examples.columns]
    return examples.select(*common_columns).union(prior.select(*common_columns))


def fit_least_squares(
    examples: DataFrame, width: int, model_path: str
) -> LinearRegressionModel:
    """Fit a linear regression in one pass using the normal equations, and save the model."""
    estimator = LinearRegression(solver="normal", regParam=L2_PENALTY)
    model = estimator.fit(add_prior_examples(examples, width, [0.0]))
    save_model(model, model_path)
    return model


def fit_huber(
    examples: DataFrame, width: int, thresholds: Sequence[float], model_path: str
) -> LinearRegressionModel:
    """Fit a robust regression using Huber's method of modified residuals, and save the model.

    Runs one least-squares fit per threshold, clipping labels to within that threshold of the
    previous iteration's prediction.
    """
    estimator = LinearRegression(solver="normal", regParam=L2_PENALTY)
    examples = add_prior_examples(examples, width, [0.0])
    scored = examples.withColumn("prediction", lit(0.0))
    prediction = col("prediction")
    for threshold in thresholds:
        clipped_label = prediction + clamp(
            col("label") - prediction, -threshold, threshold
        )
        model = estimator.fit(scored.select("features", clipped_label.alias("label")))
        scored = model.transform(examples)
    save_model(model, model_path)
    return model


def save_model(model: MLWritable, path: str) -> None:
    """Save the model to a new directory. Use the model class's ``load`` to restore it for scoring."""
    model.save(path)
    log.info("saved the model to %s", path)


def evaluate_errors(
    scored: DataFrame, metric: str, model_error: Column, baseline_error: Column
) -> ErrorMetrics:
    """Compute the model and baseline error aggregates in one pass, and log them."""
    errors = ErrorMetrics(metric, *scored.agg(model_error, baseline_error).first())
    log.info("%s: model %s, baseline %s", metric, errors.model, errors.baseline)
    return errors
