"""Test fitted models against brute-force NumPy references, and trained models by accuracy on held-out sites."""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import pytest
from sitecast.models.classifiers import predict_smoke_onset
from sitecast.models.daily_shapes import cluster_daily_shapes
from sitecast.models.forecasts import prediction_intervals, train_day_ahead
from sitecast.models.gru import GruForecaster
from sitecast.models.robust import fit_huber
from sitecast.models.sequence import (
    TrainingConfig,
    forecast_latest,
    load_sequence_model,
    train_sequence_model,
)
from sitecast.plans import archive
from sitecast.plans.samples_sql import MULTIVARIATE_SAMPLES
from sitecast.plans.shared_sql import (
    HOURLY_VALUES,
    HAS_VALID_SITE_AND_TIME,
    build_consecutive_hours_sql,
)
from sitecast.sources.tables import load_table
from tests.compare import assert_matches_sql, connect
from tests.stopping import stop_before_commit


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["medium_dir", "odd_dir"])
def learning(request):
    """Return a data directory and whether its tables contain a learnable signal."""
    return request.getfixturevalue(request.param), request.param == "medium_dir"


@cache
def particle_windows(data_dir: str, span: int) -> tuple[pd.DataFrame, np.ndarray]:
    windows = (
        connect(data_dir)
        .sql(
            f"WITH {HOURLY_VALUES} FROM {build_consecutive_hours_sql('particles', 'value', span)}"
        )
        .df()
    )
    windows = windows.sort_values(["site", "date", "start_hour"], ignore_index=True)
    return windows, np.stack(windows["steps"])


def ridge(inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Solve ridge regression as least squares, adding one row per weight for the L2 penalty."""
    design = np.vstack(
        [np.insert(inputs, 0, 1, axis=1), np.eye(inputs.shape[1] + 1)[1:]]
    )
    return np.linalg.lstsq(
        design, np.concatenate([targets, np.zeros(inputs.shape[1])]), rcond=None
    )[0]


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2)
        / n_positive
        / n_negative
    )


def held_out(result: pd.DataFrame) -> pd.DataFrame:
    """Return the test rows, asserting that no site spans both splits and a fifth of the sites are held out."""
    splits_by_site = result.groupby("site")["split"].unique()
    assert splits_by_site.map(len).eq(1).all() and splits_by_site.str[0].eq(
        "test"
    ).sum() == max(1, len(splits_by_site) // 5)
    return result[result["split"] == "test"]


def huber_gradient(rows: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    design = np.insert(rows[:, 1:], 0, 1, axis=1)
    return design.T @ np.clip(rows[:, 0] - design @ coefficients, -5, 5) / len(rows)


@pytest.mark.parametrize(
    "rows",
    [[(900.0, 1.0, 2.0)], [(500.0 * (n % 3), float(n), 2.0 * n) for n in range(7)]],
)
def test_huber_fit_handles_rank_deficient_inputs(spark, rows):
    fit = fit_huber(
        spark.createDataFrame(rows, "y double, a double, b double"), "y", ["a", "b"]
    ).toPandas()
    np.testing.assert_allclose(
        huber_gradient(np.array(rows), fit["coefficient"].to_numpy()), 0, atol=1e-6
    )


def test_day_ahead_forecast(spark, learning, tmp_path):
    data_dir, is_learnable = learning
    result = train_day_ahead(load_table(spark, data_dir, "logger_hours"), str(tmp_path))
    expected_columns = "site, window_start_idx, x[24][1] AS last_input, list_transform(y, lambda step: step[1]) AS actual"
    assert_matches_sql(
        result.drop("split", "forecast"),
        f"SELECT {expected_columns} FROM ({MULTIVARIATE_SAMPLES})",
        data_dir,
    )
    predictions = result.toArrow().to_pandas()
    assert np.isfinite(np.stack(predictions["forecast"])).all()
    test = held_out(predictions)
    last_input = test[["last_input"]].to_numpy()
    baseline_errors = np.abs(
        np.stack(test["actual"]) - np.where(np.isfinite(last_input), last_input, np.nan)
    )
    errors = np.where(
        np.isfinite(baseline_errors),
        np.abs(np.stack(test["actual"]) - np.stack(test["forecast"])),
        np.nan,
    )
    report = (
        spark.read.parquet(str(tmp_path / "test_errors")).orderBy("step").toPandas()
    )
    np.testing.assert_allclose(report["mae"], np.nanmean(errors, axis=0))
    assert not is_learnable or np.nanmean(errors) < 0.9 * np.nanmean(baseline_errors)


@pytest.mark.parametrize("n_sites", [1, 3])
def test_models_handle_single_site_and_constant_series(spark, tmp_path, n_sites):
    constant_series = spark.range(48 * n_sites).selectExpr(
        "id div 48 AS site", "pmod(id, 48) AS hour", "7D AS value"
    )
    onset = predict_smoke_onset(constant_series, str(tmp_path / "onset")).toPandas()
    assert len(onset) == 19 * n_sites and set(onset["probability"]) == {
        0.5 if n_sites == 1 else 0.0
    }
    np.testing.assert_allclose(
        prediction_intervals(constant_series).toPandas()[
            ["lower_bound", "upper_bound"]
        ],
        7,
    )
    clusters = (
        cluster_daily_shapes(constant_series, str(tmp_path / "centres"))
        .select("cluster", "distance")
        .collect()
    )
    assert clusters == [(0, 0.0)] * 2 * n_sites


def test_huber_fit_raises_when_not_converged(spark):
    readings = spark.range(50).selectExpr(
        "double(id) AS wind", "double(id * id) AS smoke"
    )
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_huber(readings, "smoke", ["wind"], max_passes=1)


def test_network_gradient_matches_finite_differences():
    network = GruForecaster(window=4, horizon=3, n_features=2, hidden=3)
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.5, len(network.initial_weights(0)))
    inputs = rng.normal(size=(5, 4, 2))
    targets = rng.normal(size=(5, 3, 2))
    inputs[0, 1, 0] = targets[2, 0, 1] = np.nan

    def compute_loss(flat_weights):
        return network.loss_and_gradient(flat_weights, inputs, targets)[0]

    numerical_gradient = [
        (compute_loss(weights + delta) - compute_loss(weights - delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(weights))
    ]
    np.testing.assert_allclose(
        network.loss_and_gradient(weights, inputs, targets)[1],
        numerical_gradient,
        atol=1e-8,
    )


def test_sequence_model_is_independent_of_task_count(
    spark, odd_dir, tmp_path, monkeypatch
):
    readings = load_table(spark, odd_dir, "logger_hours")
    weights = []
    for n_tasks in (1, 24):
        monkeypatch.setattr(
            "sitecast.operators.windows.tasks_for_windows",
            lambda *_, n_tasks=n_tasks: n_tasks,
        )
        train_sequence_model(
            readings,
            f"{tmp_path}/{n_tasks}",
            training=TrainingConfig(epochs=1, samples_per_worker=200),
        )
        weights.append(load_sequence_model(spark, f"{tmp_path}/{n_tasks}").weights)
    np.testing.assert_allclose(*weights, atol=1e-6)


def test_sequence_training_resumes_from_checkpoint(spark, odd_dir, tmp_path):
    readings = load_table(spark, odd_dir, "logger_hours")

    def train(name, **settings):
        train_sequence_model(
            readings,
            str(tmp_path / name),
            training=TrainingConfig(epochs=2, **settings),
        )
        return load_sequence_model(spark, str(tmp_path / name))

    with stop_before_commit("stopped", after=1):
        train("stopped")
    assert load_sequence_model(spark, str(tmp_path / "stopped")).epoch == 1
    resumed = train("stopped")
    uninterrupted = train("unbroken")
    assert resumed.epoch == 2 and np.isfinite(resumed.weights).all()
    np.testing.assert_allclose(resumed.weights, uninterrupted.weights, atol=1e-5)
    forecasts = np.array(
        [row.forecast for row in forecast_latest(readings, resumed).collect()]
    )
    assert forecasts.shape == (5, 24, 8) and np.isfinite(forecasts).all()
    with pytest.raises(ValueError, match="other settings"):
        train("stopped", hidden=5)


def test_approximate_quantiles_are_within_rank_error_bound(spark, learning):
    data_dir, _ = learning
    sql = "SELECT measure, year(date) AS year, value FROM observations WHERE date IS NOT NULL AND isfinite(value)"
    readings = connect(data_dir).sql(sql).df()
    estimates = archive.approx_value_quantiles(spark, data_dir).collect()
    groups = {key: rows["value"] for key, rows in readings.groupby(["measure", "year"])}
    groups |= {
        (measure, None): rows["value"] for measure, rows in readings.groupby("measure")
    }
    assert len(estimates) == 4 * len(groups)
    for measure, year, percent, n_values, estimate in estimates:
        values = groups[measure, year]
        assert n_values == len(values)
        assert (
            values.lt(estimate).mean() - 0.002
            <= percent / 100
            <= values.le(estimate).mean() + 0.002
        )


def test_approximate_coverage_is_within_tolerance(spark, learning):
    data_dir, _ = learning
    sql = f"""
        SELECT measure, year(date), count(*), count(DISTINCT site), count(DISTINCT (site, date, start_hour))
        FROM observations WHERE {HAS_VALID_SITE_AND_TIME} GROUP BY measure, ROLLUP (year(date))"""
    expected = {
        row[:2]: (row[2], pytest.approx(row[3:], rel=0.03))
        for row in connect(data_dir).sql(sql).fetchall()
    }
    estimates = archive.approx_distinct_coverage(spark, data_dir).collect()
    assert {row[:2]: (row[2], row[3:]) for row in estimates} == expected
