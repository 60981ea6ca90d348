"""Linear autoregressive forecasting for (site, hour, value) time series."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, covar_pop, expr, pandas_udf

from sitecast.functions.dates import from_hour_index
from sitecast.models.arrays import (
    Columns,
    Windows,
    latest_windows,
    map_windows,
    pack_hours,
)
from sitecast.models.ridge import LinearModel, cross_products, solve_ridge
from sitecast.operators.samples import TWO_HOURS_AHEAD, SampleShape
from sitecast.operators.windows import assign_hour_blocks, hour_block_window
from sitecast.sources.scratch import materialize


def fit_pooled(
    series: DataFrame, shape: SampleShape = TWO_HOURS_AHEAD, penalty: float = 1.0
) -> LinearModel:
    """Fit one ridge model on the gap-free samples of all sites. If there are none, the model has no coefficients."""
    products = cross_products(
        pack_hours(series, shape.span),
        shape.span,
        lambda windows: windows.first_feature,
    )
    if not products:
        return LinearModel(np.empty((0, 0)), 0)
    return solve_ridge(
        products[0], slice(shape.window), slice(shape.window, shape.span), penalty
    )


def forecast_next_hours(series: DataFrame, model: LinearModel) -> DataFrame:
    """Apply a `fit_pooled` model to each site's latest gap-free window, returning one row per site and lead time."""
    n_terms, horizon = model.coefficients.shape
    window = n_terms - 1
    leads = np.arange(1, horizon + 1)

    def forecast(windows: Windows) -> Columns:
        return {
            "site": np.repeat(windows.site, horizon),
            "lead_hours": np.tile(leads, len(windows.site)),
            "hour": np.add.outer(windows.start + window - 1, leads).ravel(),
            "forecast": model.predict(windows.first_feature).ravel(),
        }

    schema = "site bigint, lead_hours int, hour bigint, forecast double"
    if horizon == 0:
        forecasts = series.sparkSession.createDataFrame([], schema)
    else:
        forecasts = map_windows(
            latest_windows(pack_hours(series, window), window), window, forecast, schema
        )
    return forecasts.select(
        "site", "lead_hours", *from_hour_index(col("hour")), "forecast"
    )


def fit_per_site(
    series: DataFrame,
    lags: Sequence[int] = (1, 2, 24),
    min_samples: int = 100,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit a ridge model per site on the values `lags` hours earlier, and return its coefficients and training RMSE.

    A regular aggregation reduces each site to means and covariances, so no task has to hold all of a site's samples.
    """
    lag_features = {
        f"lag_{lag}": F.max("value").over(
            hour_block_window("site").rangeBetween(-lag, -lag)
        )
        for lag in lags
    }
    samples = (
        assign_hour_blocks(series, before=max(lags))
        .withColumns(lag_features)
        .where("_own")
        .dropna()
    )
    variables = [*lag_features, "value"]
    moments = samples.groupBy("site").agg(
        count("*").alias("n_cases"),
        array(*map(avg, variables)).alias("means"),
        array(
            *(covar_pop(*sorted([a, b])) for a in variables for b in variables)
        ).alias("covariances"),
    )
    fields = ["intercept", *(f"weight_{lag}" for lag in lags), "rmse"]

    @pandas_udf(", ".join(f"{name} double" for name in fields))
    def solve(
        n_samples: pd.Series, means: pd.Series, covariances: pd.Series
    ) -> pd.DataFrame:
        matrices = np.stack(covariances).reshape(-1, len(variables), len(variables))
        return pd.DataFrame(
            _solve_ridge_per_site(
                np.stack(means), matrices, penalty / n_samples.to_numpy()
            ),
            columns=fields,
        )

    return (
        moments.where(col("n_cases") >= min_samples)
        .select(
            "site", "n_cases", solve("n_cases", "means", "covariances").alias("model")
        )
        .select("site", "n_cases", "model.*")
    )


def backtest_window_sizes(
    series: DataFrame, sizes: Sequence[int] = (3, 6, 12, 24), penalty: float = 1.0
) -> DataFrame:
    """Backtest next-hour models of each window size, evaluating on each year after training on all earlier years.

    Two passes cover all sizes and years: one sums each year's cross products, the other computes the errors.
    """
    target_idx = max(sizes)
    packed = materialize(pack_hours(series, target_idx + 1))

    def get_target_years(windows: Windows) -> np.ndarray:
        return (windows.start + target_idx).astype("datetime64[h]").astype(
            "datetime64[Y]"
        ).astype(int) + 1970

    products_by_year = cross_products(
        packed, target_idx + 1, lambda windows: windows.first_feature, get_target_years
    )
    models: dict[tuple[int, int], LinearModel] = {}
    for year in sorted(products_by_year)[1:]:
        history = sum(
            products
            for train_year, products in products_by_year.items()
            if train_year < year
        )
        for size in sizes:
            models[size, year] = solve_ridge(
                history,
                slice(target_idx - size, target_idx),
                slice(target_idx, None),
                penalty,
            )

    def sum_errors(windows: Windows) -> Columns:
        years, rows = get_target_years(windows), []
        for (size, year), model in models.items():
            samples = windows.first_feature[years == year, target_idx - size :]
            errors = samples[:, -1] - model.predict(samples[:, :-1])[:, 0]
            rows.append(
                (
                    size,
                    year,
                    model.n_samples,
                    len(errors),
                    errors @ errors,
                    np.abs(errors).sum(),
                )
            )
        return pd.DataFrame(
            rows,
            columns=["window_size", "year", "n_train", "n_test", "squared", "absolute"],
        )

    schema = "window_size int, year int, n_train bigint, n_test bigint, squared double, absolute double"
    return (
        map_windows(packed, target_idx + 1, sum_errors, schema)
        .groupBy("window_size", "year", "n_train")
        .agg(
            F.sum("n_test").alias("n_test"),
            expr("sqrt(sum(squared) / sum(n_test)) AS rmse"),
            expr("sum(absolute) / sum(n_test) AS mae"),
        )
    )


def _solve_ridge_per_site(
    means: np.ndarray, covariances: np.ndarray, penalty_per_sample: np.ndarray
) -> np.ndarray:
    """Return the intercept, weights and RMSE for each site in a batch. The target is the last variable."""
    ridge = penalty_per_sample[:, None, None] * np.eye(means.shape[1] - 1)
    weights = (
        np.linalg.pinv(covariances[:, :-1, :-1] + ridge) @ covariances[:, :-1, -1:]
    )[:, :, 0]
    # Ignoring the intercept, a sample's residual is this linear combination of the variables.
    residual_coefs = np.column_stack([-weights, np.ones(len(weights))])
    variance = np.einsum("si,sij,sj->s", residual_coefs, covariances, residual_coefs)
    return np.column_stack(
        [
            (residual_coefs * means).sum(axis=1),
            weights,
            np.sqrt(np.maximum(variance, 0)),
        ]
    )
