"""Anomaly detection for faulty observations, based on the joint distribution of the ten measures.

Range checks miss inconsistent values, such as an apparent temperature of 35 in freezing weather or
rain with a clear-sky code. The model fits one multivariate Gaussian per weather regime. The anomaly
score is the Mahalanobis distance to the nearest regime, computed over the non-null measures.
"""

from collections.abc import Callable
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    get,
    lit,
    log1p,
    pandas_udf,
    signum,
    when,
)

from barolake import schemas
from barolake.functions.measures import MAX_TEMPERATURE_C, MIN_TEMPERATURE_C, clamp

# Physically possible (min, max) values for each measure.
_VALID_RANGES = {
    "temperature_c": (MIN_TEMPERATURE_C, MAX_TEMPERATURE_C),
    "relative_humidity_pct": (0, 100),
    "apparent_temperature_c": (-120, 90),
    "precipitation_mm": (0, 400),
    "rain_mm": (0, 400),
    "weather_code": (0, 99),
    "cloud_cover_pct": (0, 100),
    "surface_pressure_hpa": (300, 1100),
    "wind_speed_kmh": (0, 400),
    "wind_direction_deg": (0, 360),
}
# Inclusive WMO weather code ranges for each wet regime. Other codes and nulls are treated as dry.
_WET_REGIME_CODE_RANGES = {
    "rain": [(50, 69), (80, 84), (87, 99)],
    "snow": [(70, 79), (85, 86)],
}
# Measures have a resolution of 0.1, so smaller deviations are not significant.
_VARIANCE_FLOOR = 0.1**2
# Replaces NaN and values that would overflow when squared.
_EXTREME_VALUE = 1e9
_EM_STEPS, _EM_TOLERANCE = 500, 1e-4
_REGIME_SCHEMA = (
    "regime string, observations long, mean array<double>, covariance array<double>"
)
ANOMALY_THRESHOLD = 6.0


def _build_features() -> list[Column]:
    """Return the measures in column order, log-scaling the long-tailed precipitation amounts."""
    clamped = {
        name: clamp(col(name), -_EXTREME_VALUE, _EXTREME_VALUE)
        for name in schemas.MEASURES
    }
    return [
        signum(value) * log1p(F.abs(value)) if name.endswith("_mm") else value
        for name, value in clamped.items()
    ]


def _first_out_of_range_measure() -> Column:
    violations = [
        when(~col(name).between(*bounds), name)
        for name, bounds in _VALID_RANGES.items()
    ]
    return coalesce(*violations)


def learn_regimes(silver: DataFrame) -> DataFrame:
    """Estimate each regime's ``mean`` vector and the upper triangle of its ``covariance`` matrix.

    A few outliers can inflate the covariance enough to mask smaller anomalies, so the regimes are
    refitted after removing the outliers found by the initial fit.
    """
    distance = _build_regime_scorer(_fit_regimes(silver))(*_build_features())[
        "distance"
    ]
    return _fit_regimes(silver.where(distance <= ANOMALY_THRESHOLD))


def _fit_regimes(silver: DataFrame) -> DataFrame:
    """Fit each regime on all in-range values, including those from rows with missing measures.

    A single pass sums the values and their pairwise products by regime and missingness pattern,
    producing at most a few thousand rows. A measure that is always missing gets a null mean.
    """
    names = schemas.MEASURES
    code = col("weather_code")
    wet_regime_cases = [
        when(code.between(*bounds), name)
        for name, ranges in _WET_REGIME_CODE_RANGES.items()
        for bounds in ranges
    ]
    valid_features = {
        name: when(col(name).between(*_VALID_RANGES[name]), value)
        for name, value in zip(names, _build_features(), strict=True)
    }
    pairs = combinations_with_replacement(("1D", *names), 2)
    regime_moments = (
        silver.withColumns(
            {"regime": coalesce(*wet_regime_cases, lit("dry")), **valid_features}
        )
        .dropna(how="all", subset=names)
        .groupBy("regime", *[col(name).isNull() for name in names])
        .agg(
            expr(f"array({', '.join(f'sum({a} * {b})' for a, b in pairs)})").alias(
                "moments"
            )
        )
        .groupBy("regime")
        .agg(collect_list("moments"))
    )
    fits = [
        (regime, *_fit_gaussian_em(pattern_moments))
        for regime, pattern_moments in regime_moments.collect()
    ]
    return silver.sparkSession.createDataFrame(fits, _REGIME_SCHEMA).coalesce(1)


def _fit_gaussian_em(
    pattern_moments: list[list[float | None]],
) -> tuple[int, list, list]:
    """Fit a Gaussian with EM and return the row count, mean and upper triangle of the covariance.

    Each iteration imputes missing measures by regression on the observed ones and adds the residual
    variance. Unlike pairwise estimation, this always produces a valid covariance matrix.
    """
    moments = [
        _to_symmetric_matrix(upper, len(schemas.MEASURES) + 1)
        for upper in pattern_moments
    ]
    row_count = sum(matrix[0, 0] for matrix in moments)
    observed_counts = sum(matrix[0, 0] * ~np.isnan(matrix[0, 1:]) for matrix in moments)
    total_moments = np.nansum(moments, axis=0)
    mean = total_moments[0, 1:] / observed_counts.clip(1)
    covariance = np.diag(
        (np.diag(total_moments)[1:] / observed_counts.clip(1) - mean**2).clip(0)
    )
    for _ in range(_EM_STEPS):
        expected_moments = (
            sum(
                _compute_expected_moments(matrix, mean, covariance)
                for matrix in moments
            )
            / row_count
        )
        previous_covariance, mean = covariance, expected_moments[0, 1:]
        covariance = expected_moments[1:, 1:] - np.outer(mean, mean)
        if np.abs(covariance - previous_covariance).max() < _EM_TOLERANCE:
            break
    means = [
        value if count else None
        for value, count in zip(mean.tolist(), observed_counts, strict=True)
    ]
    return int(row_count), means, covariance[np.triu_indices(len(mean))].tolist()


def _compute_expected_moments(
    moments: np.ndarray, mean: np.ndarray, covariance: np.ndarray
) -> np.ndarray:
    """Compute expected cross-product sums of ``[1, *measures]`` given the observed values (E-step)."""
    moment_mask = ~np.isnan(moments[0])
    observed = moment_mask[1:]
    slopes = covariance[:, observed] @ np.linalg.pinv(
        covariance[np.ix_(observed, observed)], 1e-9
    )
    slopes[observed] = np.eye(observed.sum())
    imputation_matrix = np.eye(len(moment_mask), moment_mask.sum())
    imputation_matrix[1:] = np.column_stack([mean - slopes @ mean[observed], slopes])
    expected_moments = (
        imputation_matrix
        @ moments[np.ix_(moment_mask, moment_mask)]
        @ imputation_matrix.T
    )
    expected_moments[1:, 1:] += moments[0, 0] * (
        covariance - slopes @ covariance[observed]
    )
    return expected_moments


def _to_symmetric_matrix(upper_triangle: list[float | None], size: int) -> np.ndarray:
    upper = np.zeros((size, size))
    upper[np.triu_indices(size)] = np.array(upper_triangle, dtype=float)
    return upper + np.triu(upper, 1).T


def score(
    silver: DataFrame, regimes: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score observations against the output of ``learn_regimes``. Rows with no measures score null.

    An observation is ``anomalous`` if it exceeds ``threshold`` or has an out-of-range value. Its
    ``suspect_measure`` is the first one out of range, or else the one least explained by the others.
    """
    fit = _build_regime_scorer(regimes)(*_build_features())
    out_of_range_measure = _first_out_of_range_measure()
    most_anomalous_measure = get(lit(list(schemas.MEASURES)), col("fit.worst"))
    suspect = coalesce(
        out_of_range_measure,
        when(col("fit.distance") > threshold, most_anomalous_measure),
    )
    return (
        silver.withColumn("fit", fit)
        .withColumn("suspect_measure", suspect)
        .select(
            "source",
            "event_id",
            "city",
            "observed_at",
            col("fit.distance").alias("anomaly_score"),
            col("suspect_measure").isNotNull().alias("anomalous"),
            "suspect_measure",
        )
    )


def train(silver: DataFrame, model_path: str) -> DataFrame:
    """Fit the regimes, save them as Parquet, and score all of ``silver`` with the saved model."""
    regimes = learn_regimes(silver)
    regimes.write.parquet(model_path)
    return score(
        silver, silver.sparkSession.read.schema(regimes.schema).parquet(model_path)
    )


def _build_regime_scorer(regimes: DataFrame) -> Callable[..., Column]:
    """Build a UDF returning the distance to the nearest regime and the most anomalous measure's index."""
    num_measures = len(schemas.MEASURES)
    gaussians = []
    for regime in regimes.collect():
        mean = np.array(regime.mean, dtype=float)
        # Use a very large variance for measures never observed in this regime, so any value fits.
        variance_floor = np.where(np.isnan(mean), _EXTREME_VALUE**2, _VARIANCE_FLOOR)
        covariance = _to_symmetric_matrix(regime.covariance, num_measures) + np.diag(
            variance_floor
        )
        gaussians.append((np.nan_to_num(mean), covariance))

    @pandas_udf("distance double, worst int")
    def score_nearest_regime(*measures: pd.Series) -> pd.DataFrame:
        values = np.column_stack(measures)
        min_distance = np.full(len(values), np.nan)
        worst_index = np.zeros(len(values), dtype="int32")
        patterns = ~np.isnan(values) @ (1 << np.arange(num_measures))
        # Marginalising out the missing measures gives a Gaussian over the observed ones.
        for pattern in np.unique(patterns[patterns > 0]):
            row_indices = np.flatnonzero(patterns == pattern)
            observed = np.flatnonzero(~np.isnan(values[row_indices[0]]))
            for mean, covariance in gaussians:
                precision = np.linalg.inv(covariance[np.ix_(observed, observed)])
                deviations = values[np.ix_(row_indices, observed)] - mean[observed]
                weighted_deviations = deviations @ precision
                distance = np.sqrt(
                    np.abs((weighted_deviations * deviations).sum(axis=1))
                )
                is_closer = ~(min_distance[row_indices] <= distance)
                z_scores = np.abs(weighted_deviations[is_closer]) / np.sqrt(
                    np.diag(precision)
                )
                min_distance[row_indices[is_closer]] = distance[is_closer]
                worst_index[row_indices[is_closer]] = observed[z_scores.argmax(axis=1)]
        return pd.DataFrame({"distance": min_distance, "worst": worst_index})

    return score_nearest_regime
