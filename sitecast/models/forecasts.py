"""Particle forecasting models, evaluated on held-out sites."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from sitecast.catalogue import FEATURES
from sitecast.functions.dates import from_hour_index
from sitecast.functions.values import is_finite
from sitecast.models.arrays import (
    Columns,
    Windows,
    map_windows,
    pack_hours,
    pack_rows,
    soften,
    unsoften,
)
from sitecast.models.ridge import LinearModel, cross_products, solve_ridge
from sitecast.operators.samples import DAY_AHEAD, TWO_HOURS_AHEAD, SampleShape
from sitecast.operators.splits import DEFAULT_HOLD_OUT, HoldOut, draw_test_sites
from sitecast.sources.scratch import materialize
from sitecast.sources.tables import write_table

# Overlapping samples are highly correlated, so small datasets need strong regularisation. It barely affects large ones.
_DAY_AHEAD_PENALTY = 30.0


def train_day_ahead(
    readings: DataFrame,
    output_path: str,
    features: Sequence[str] = FEATURES,
    shape: SampleShape = DAY_AHEAD,
    hold_out: HoldOut = DEFAULT_HOLD_OUT,
) -> DataFrame:
    """Fit a model on the training sites to forecast the first feature, and return its forecast for every sample.

    The model is saved to `<output_path>/model` and reloaded for forecasting. The test error of each target step is
    written to `<output_path>/test_errors`, along with that of a naive baseline that repeats the last input.
    """
    spark = readings.sparkSession
    packed = materialize(pack_rows(readings, features, shape.span))
    site_split = draw_test_sites(packed, hold_out)

    def build_training_matrix(windows: Windows) -> np.ndarray:
        targets = soften(windows.first_feature[:, shape.window :])
        has_target = np.isfinite(targets).any(axis=1)
        return np.hstack(
            [
                _build_features(windows.values[:, : shape.window]),
                _impute_missing(targets),
            ]
        )[has_target]

    n_inputs = _build_features(np.zeros((1, shape.window, len(features)))).shape[1]
    gram_matrices = cross_products(
        packed.filter(~site_split.is_test()), shape.span, build_training_matrix
    )
    _fit_ridge_or_naive(gram_matrices, n_inputs, shape, _DAY_AHEAD_PENALTY).save(
        spark, f"{output_path}/model"
    )

    model = LinearModel.load(spark, f"{output_path}/model")
    write_table(
        compute_step_errors(
            forecast_day_ahead(packed.filter(site_split.is_test()), model, shape)
        ),
        f"{output_path}/test_errors",
    )
    forecasts = forecast_day_ahead(packed, model, shape)
    return forecasts.select(
        "site",
        "window_start_idx",
        site_split.split(),
        "last_input",
        "actual",
        "forecast",
    )


def forecast_day_ahead(
    packed: DataFrame, model: LinearModel, shape: SampleShape = DAY_AHEAD
) -> DataFrame:
    """Apply a `train_day_ahead` model to every sample from `pack_rows`, returning forecasts and actual values."""

    def forecast_batch(windows: Windows) -> Columns:
        return {
            "site": windows.site,
            "window_start_idx": windows.start,
            "last_input": windows.first_feature[:, shape.window - 1],
            "actual": windows.first_feature[:, shape.window :],
            "forecast": unsoften(
                model.predict(_build_features(windows.values[:, : shape.window]))
            ),
        }

    schema = "site bigint, window_start_idx bigint, last_input double, actual array<double>, forecast array<double>"
    return map_windows(packed, shape.span, forecast_batch, schema)


def compute_step_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error per target step for the forecast and the naive last-value baseline."""
    return (
        forecasts.selectExpr(
            "last_input", "forecast", "posexplode(actual) AS (position, value)"
        )
        .filter(is_finite("value") & is_finite("last_input"))
        .groupBy(expr("position + 1 AS step"))
        .agg(
            expr("count(*) AS n_values"),
            expr("avg(abs(value - forecast[position])) AS mae"),
            expr("avg(abs(value - last_input)) AS last_input_mae"),
        )
    )


def prediction_intervals(
    series: DataFrame,
    coverage: float = 0.9,
    shape: SampleShape = TWO_HOURS_AHEAD,
    hold_out: HoldOut = DEFAULT_HOLD_OUT,
) -> DataFrame:
    """Return a prediction interval for the last target hour of each contiguous sample in a (site, hour, value) series.

    The bounds are a linear forecast plus quantiles of its training residuals, both on the asinh scale. The inverse
    transform makes the intervals narrow in clean air and wide in smoke.
    """
    packed = materialize(pack_hours(series, shape.span))
    site_split = draw_test_sites(packed, hold_out)
    train_df = packed.filter(~site_split.is_test())
    gram_matrices = cross_products(
        train_df, shape.span, lambda windows: soften(windows.first_feature)
    )
    model = _fit_ridge_or_naive(gram_matrices, shape.window, shape, penalty=1.0)

    def predict_last_step(windows: Windows) -> np.ndarray:
        return model.predict(soften(windows.first_feature[:, : shape.window]))[:, -1]

    def compute_residuals(windows: Windows) -> Columns:
        return {
            "error": soften(windows.first_feature[:, -1]) - predict_last_step(windows)
        }

    quantiles = [(1 - coverage) / 2, (1 + coverage) / 2]
    low, high = map_windows(
        train_df, shape.span, compute_residuals, "error double"
    ).approxQuantile("error", quantiles, 0.001) or (0, 0)

    def compute_intervals(windows: Windows) -> Columns:
        point_forecast = predict_last_step(windows)
        return {
            "site": windows.site,
            "hour": windows.start,
            "actual": windows.first_feature[:, -1],
            "lower_bound": unsoften(point_forecast + low),
            "upper_bound": unsoften(point_forecast + high),
        }

    schema = "site bigint, hour bigint, actual double, lower_bound double, upper_bound double"
    start_cols = from_hour_index(col("hour"), "x_start_date", "x_start_hour")
    intervals = map_windows(packed, shape.span, compute_intervals, schema)
    return intervals.select(
        "site", *start_cols, "actual", site_split.split(), "lower_bound", "upper_bound"
    )


def _fit_ridge_or_naive(
    gram_matrices: dict[int, np.ndarray],
    n_inputs: int,
    shape: SampleShape,
    penalty: float,
) -> LinearModel:
    """Fit a ridge model, falling back to a naive last-value model if there is no training data.

    The fallback requires the model inputs to start with the values of the input window.
    """
    if gram_matrices:
        return solve_ridge(
            gram_matrices[0], slice(n_inputs), slice(n_inputs, None), penalty
        )
    coefficients = np.zeros((n_inputs + 1, shape.horizon))
    coefficients[shape.window] = 1
    return LinearModel(coefficients, 0)


def _build_features(inputs: np.ndarray) -> np.ndarray:
    """Build the feature matrix: original and despiked particle series, shape-level interactions and weather trends."""
    particles = _impute_missing(soften(inputs[:, :, 0]))
    neighbours = sliding_window_view(
        np.pad(particles, ((0, 0), (1, 1)), "reflect"), 3, axis=1
    )
    before, current, after = np.moveaxis(neighbours, 2, 0)
    despiked = np.clip(current, np.minimum(before, after), np.maximum(before, after))
    level = despiked.mean(axis=1, keepdims=True)
    weather = _impute_missing(inputs[:, :, 1:])
    first, last, mean = (
        np.arcsinh(values)
        for values in (weather[:, 0], weather[:, -1], weather.mean(axis=1))
    )
    return np.hstack(
        [
            particles,
            despiked,
            (despiked - level) * np.tanh(level / 2),
            last - first,
            last - mean,
        ]
    )


def _impute_missing(values: np.ndarray) -> np.ndarray:
    """Replace non-finite values with the mean of the window's finite values, or with zero if there are none."""
    finite_mask = np.isfinite(values)
    total = np.where(finite_mask, values, 0).sum(axis=1, keepdims=True)
    return np.where(
        finite_mask,
        values,
        total / np.maximum(finite_mask.sum(axis=1, keepdims=True), 1),
    )
