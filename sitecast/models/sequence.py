"""Distributed training of the sequence network.

In each epoch every worker runs Adam over its own partition of the training samples, starting from the same weights,
and Spark averages the results (local SGD; Stich, 2019). Partitioning depends on the data and not on the cluster size,
so a larger cluster trains the same model faster instead of a worse one with fewer steps per worker. Weights are
checkpointed after each epoch, so an interrupted run can resume, and a failed task is simply retried.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, get, lit, pmod, size, xxhash64

from sitecast.catalogue import FEATURES
from sitecast.models.arrays import (
    Columns,
    Windows,
    map_windows,
    pack_rows,
    soften,
    sum_over_tasks,
    unsoften,
)
from sitecast.models.gru import Adam, GruForecaster
from sitecast.operators.samples import DAY_AHEAD, SampleShape, get_latest_inputs
from sitecast.operators.splits import DEFAULT_HOLD_OUT, HoldOut, draw_test_sites
from sitecast.sources.scratch import materialize
from sitecast.sources.stored import StoredTable

log = logging.getLogger(__name__)

_EPOCH_SCHEMA = "epoch int, loss double, settings string, mean array<double>, spread array<double>, weights array<float>"

# Standardised readings are clipped to this many standard deviations to limit the effect of spikes.
_MAX_Z_SCORE = 6

# Maximum number of workers. Beyond this limit, partitions get larger instead.
_MAX_WORKERS = 100_000


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Only `epochs` may change when a run is resumed."""

    epochs: int = 3
    hidden: int = 16
    batch_size: int = 128
    learning_rate: float = 0.004
    seed: int = 42
    samples_per_worker: int = 15_000


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class SequenceModel:
    """The network and its weights at a given epoch, with each feature's mean and standard deviation for scaling."""

    network: GruForecaster
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    epoch: int = 0
    loss: float | None = None

    def scale(self, values: np.ndarray) -> np.ndarray:
        """Transform, standardise and clip readings for the network. Non-finite values are treated as missing."""
        scaled = (
            soften(np.where(np.isfinite(values), values, np.nan)) - self.mean
        ) / self.spread
        return np.clip(scaled, -_MAX_Z_SCORE, _MAX_Z_SCORE).astype(np.float32)

    def forecast(self, inputs: np.ndarray) -> np.ndarray:
        """Forecast all target steps and features in original units, from inputs of shape (samples, steps, features)."""
        return unsoften(
            self.network.predict(self.weights, self.scale(inputs)) * self.spread
            + self.mean
        )


def train_sequence_model(
    readings: DataFrame,
    output_path: str,
    features: Sequence[str] = FEATURES,
    shape: SampleShape = DAY_AHEAD,
    hold_out: HoldOut = DEFAULT_HOLD_OUT,
    training: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Fit on the training sites, checkpoint each epoch to the table at `output_path`, and evaluate on the test sites.

    Returns the mean absolute error per feature and lead time for the model and the naive last-value baseline.
    """
    packed = materialize(pack_rows(readings, features, shape.span))
    is_test = draw_test_sites(packed, hold_out).is_test()
    train_df = _partition_by_worker(packed.filter(~is_test), shape, training)

    settings = {
        "features": list(features),
        **asdict(shape),
        "hold_out": asdict(hold_out),
        **asdict(training),
    }
    del settings["epochs"]
    checkpoints = StoredTable(readings.sparkSession, output_path, _EPOCH_SCHEMA)
    if checkpoints.n_changes:
        model = load_sequence_model(readings.sparkSession, output_path, settings)
    else:
        network = GruForecaster(
            shape.window, shape.horizon, len(features), training.hidden
        )
        model = SequenceModel(
            network,
            *_compute_feature_stats(train_df, len(features)),
            network.initial_weights(training.seed),
        )

    while model.epoch < training.epochs:
        model = _train_epoch(train_df, model, training)
        _commit_epoch(checkpoints, model, settings)
        log.info("Epoch %d: train loss %s", model.epoch, model.loss)
    return _compute_test_errors(packed.filter(is_test), model, features)


def load_sequence_model(
    spark: SparkSession, path: str, expected_settings: dict | None = None
) -> SequenceModel:
    """Load the model from the latest checkpoint of a training run."""
    row = StoredTable(spark, path).read().orderBy(desc("epoch")).first()
    settings = json.loads(row.settings)
    if expected_settings not in (None, settings):
        raise ValueError(f"{path} holds a model with other settings: {row.settings}")
    network = GruForecaster(
        settings["window"],
        settings["horizon"],
        len(settings["features"]),
        settings["hidden"],
    )
    weights = np.array(row.weights, np.float32)
    return SequenceModel(
        network, np.array(row.mean), np.array(row.spread), weights, row.epoch, row.loss
    )


def forecast_latest(
    readings: DataFrame, model: SequenceModel, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return a `forecast` of shape (steps, features) for each site, based on its most recent input window."""
    window = model.network.window
    inputs = get_latest_inputs(readings, features, window)
    packed = inputs.selectExpr(
        "site", f"sequence(1L, {window}) AS positions", "flatten(x) AS values"
    )

    def forecast_batch(windows: Windows) -> Columns:
        return {"site": windows.site, "forecast": model.forecast(windows.values)}

    return map_windows(
        packed, window, forecast_batch, "site bigint, forecast array<array<double>>"
    )


def _partition_by_worker(
    train_df: DataFrame, shape: SampleShape, training: TrainingConfig
) -> DataFrame:
    """Repartition to one partition per worker, sorted by hash to interleave sites and keep retries deterministic."""
    n_samples = (
        train_df.agg(F.sum(size("positions") - (shape.span - 1))).first()[0] or 0
    )
    n_workers = min(n_samples // training.samples_per_worker + 1, _MAX_WORKERS)
    row_hash = xxhash64("site", get("positions", 0))
    partitioned = train_df.repartitionById(
        n_workers, pmod(row_hash, lit(n_workers)).cast("int")
    )
    return materialize(partitioned.sortWithinPartitions(row_hash))


def _commit_epoch(
    checkpoints: StoredTable, model: SequenceModel, settings: dict
) -> None:
    row = {"epoch": model.epoch, "loss": model.loss, "settings": json.dumps(settings)}
    row |= {"mean": model.mean, "spread": model.spread, "weights": model.weights}
    checkpoints.append(
        checkpoints.spark.createDataFrame(pa.Table.from_pylist([row]), _EPOCH_SCHEMA),
        f"epoch-{model.epoch}",
    )


def _compute_feature_stats(
    train_df: DataFrame, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and standard deviation of each transformed feature. A constant feature gets a deviation of 1."""

    def sum_moments(chunks: Iterator[Windows]) -> dict[int, np.ndarray]:
        sums = np.zeros((3, n_features))
        for windows in chunks:
            finite_mask = np.isfinite(windows.values[:, 0])
            values = np.where(finite_mask, windows.values[:, 0], 0)
            sums += [
                finite_mask.sum(axis=0),
                values.sum(axis=0),
                (values**2).sum(axis=0),
            ]
        return {0: sums}

    sums = (
        sum_over_tasks(train_df, 1, sum_moments, prepare=soften)
        .get(0, np.zeros(3 * n_features))
        .reshape(3, -1)
    )
    mean, mean_square = sums[1:] / np.maximum(sums[0], 1)
    variance = mean_square - mean**2
    return mean, np.sqrt(np.where(variance > 1e-12, variance, 1))


def _train_epoch(
    train_df: DataFrame, model: SequenceModel, training: TrainingConfig
) -> SequenceModel:
    network, epoch = model.network, model.epoch + 1

    def train_on_partition(chunks: Iterator[Windows]) -> dict[int, np.ndarray]:
        """Train locally and return the sample count, then the mean loss and weights, both multiplied by that count."""
        weights = model.weights.copy()
        rng = np.random.default_rng([training.seed, epoch])
        optimiser = Adam(weights, rate=training.learning_rate / epoch)
        n_samples = total_loss = 0
        for windows in chunks:
            samples = rng.permutation(windows.values)
            for batch in np.array_split(
                samples, max(1, len(samples) // training.batch_size)
            ):
                loss, gradient = network.loss_and_gradient(
                    weights, *np.split(batch, [network.window], axis=1)
                )
                optimiser.step(gradient)
                n_samples += len(batch)
                total_loss += loss * len(batch)
        return (
            {
                0: np.concatenate(
                    [[n_samples, total_loss], weights.astype(float) * n_samples]
                )
            }
            if n_samples
            else {}
        )

    totals = sum_over_tasks(
        train_df,
        network.window + network.horizon,
        train_on_partition,
        prepare=model.scale,
    )
    if not totals:
        return replace(model, epoch=epoch)
    averages = totals[0][1:] / totals[0][0]
    return replace(
        model,
        epoch=epoch,
        loss=float(averages[0]),
        weights=averages[1:].astype(np.float32),
    )


def _compute_test_errors(
    test_df: DataFrame, model: SequenceModel, features: Sequence[str]
) -> DataFrame:
    window = model.network.window
    horizon = model.network.horizon

    def sum_errors(windows: Windows) -> Columns:
        inputs = windows.values[:, :window]
        actual = windows.values[:, window:]
        last_input = inputs[:, -1:]
        finite_mask = np.isfinite(actual) & np.isfinite(last_input)
        actual = np.where(finite_mask, actual, 0)
        return {
            "feature": np.tile(features, horizon),
            "lead_steps": np.repeat(np.arange(1, horizon + 1), len(features)),
            "n_values": finite_mask.sum(axis=0).ravel(),
            "model": np.abs(model.forecast(inputs) - actual)
            .sum(axis=0, where=finite_mask)
            .ravel(),
            "last_input": np.abs(last_input - actual)
            .sum(axis=0, where=finite_mask)
            .ravel(),
        }

    schema = "feature string, lead_steps int, n_values bigint, model double, last_input double"
    return (
        map_windows(test_df, window + horizon, sum_errors, schema)
        .groupBy("feature", "lead_steps")
        .agg(
            F.sum("n_values").alias("n_values"),
            expr("try_divide(sum(model), sum(n_values)) AS mae"),
            expr("try_divide(sum(last_input), sum(n_values)) AS last_input_mae"),
        )
    )
