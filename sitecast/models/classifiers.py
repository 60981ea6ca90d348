"""MLlib logistic regression models for smoke onset and instrument faults, evaluated on held-out sites."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    asinh,
    col,
    exp,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
)

from sitecast.catalogue import SMOKE_THRESHOLD
from sitecast.functions.dates import HOURS_PER_DAY, to_hour_index, from_hour_index
from sitecast.functions.values import mean_of_slice
from sitecast.models.arrays import SOFT_SCALE
from sitecast.operators.hourly import hourly_series, of_measure, filter_by_measure
from sitecast.operators.joins import join_salted
from sitecast.operators.splits import DEFAULT_HOLD_OUT, HoldOut, draw_test_sites
from sitecast.operators.windows import (
    assign_hour_blocks,
    steps,
    contiguous_windows,
    hour_block_window,
)
from sitecast.sources.scratch import stash

# Slices of the past 24 hours, as (offset, length), whose means are the onset model's features. The earliest slices
# cover the same time of day as the forecast horizon, one day earlier.
_PARTS_OF_DAY = ((0, 2), (2, 4), (6, 6), (12, 6), (18, 4), (22, 1), (23, 1))

# Number of hourly values on each side of a reading that the fault model compares it with.
_NEIGHBOURS = 4

# Features are clipped to this magnitude so that an extreme reading cannot cause an overflow during fitting.
_MAX_INPUT = 50.0


def predict_smoke_onset(
    series: DataFrame,
    model_path: str,
    lead_hours: int = 6,
    threshold: float = SMOKE_THRESHOLD,
    hold_out: HoldOut = DEFAULT_HOLD_OUT,
) -> DataFrame:
    """Predict the probability that the value exceeds `threshold` within the next `lead_hours`.

    Only hours at or below the threshold, with a full day of history and `lead_hours` of later data, are scored.
    """
    lookback = HOURS_PER_DAY
    samples = (
        contiguous_windows(series, ["site"], lookback + lead_hours, "value")
        .select(
            "site",
            *from_hour_index(col("hour") + (lookback - 1)),
            steps(0, lookback).alias("past"),
            (array_max(steps(lookback, lead_hours)) > threshold).alias("turns_smoky"),
        )
        .filter(col("past")[lookback - 1] <= threshold)
    )
    features = {
        f"level_{offset}": _asinh_transform(mean_of_slice("past", offset, length))
        for offset, length in _PARTS_OF_DAY
    }
    scored = train_and_score(
        samples,
        ["site", "date", "start_hour"],
        "turns_smoky",
        features,
        model_path,
        hold_out,
    )
    return scored.withColumnRenamed("score", "probability")


def score_suspect_readings(
    observations: DataFrame, model_path: str, hold_out: HoldOut = DEFAULT_HOLD_OUT
) -> DataFrame:
    """Score the fault probability of every usable particle reading, training on those with a quality label.

    The features detect stuck sensors (equal values in neighbouring hours) and spikes (a jump relative to the hours
    on both sides).
    """
    window = hour_block_window("site")
    offsets = range(1, _NEIGHBOURS + 1)
    neighbour_cols = {
        f"before_{offset}": lag("value", offset).over(window) for offset in offsets
    }
    neighbour_cols |= {
        f"after_{offset}": lead("value", offset).over(window) for offset in offsets
    }
    neighbours = (
        assign_hour_blocks(
            hourly_series(observations), before=HOURS_PER_DAY, after=HOURS_PER_DAY
        )
        .withColumns(neighbour_cols)
        .filter("_own")
        .select("site", "hour", *neighbour_cols)
    )
    readings = filter_by_measure(of_measure(observations)).select(
        "row_id",
        "site",
        to_hour_index().alias("hour"),
        "value",
        expr("quality != 0 AS faulty"),
    )
    samples = join_salted(readings, neighbours, ["site", "hour"]).selectExpr(
        "*",
        " + ".join(f"int(value <=> {name})" for name in neighbour_cols) + " AS n_equal",
        "coalesce(greatest(before_1, after_1), value) AS higher",
        "coalesce(least(before_1, after_1), value) AS lower",
    )

    value, n_equal, higher, lower = map(col, ("value", "n_equal", "higher", "lower"))
    features = {
        "equal_neighbours": least(n_equal, lit(_NEIGHBOURS)),
        "in_a_run": (n_equal >= _NEIGHBOURS - 1).cast("int"),
        "relative_rise": _asinh_transform(greatest(value, higher))
        - _asinh_transform(higher),
        "relative_dip": _asinh_transform(lower) - _asinh_transform(least(value, lower)),
        "absolute_rise": _asinh_transform(greatest(value, higher) - higher) ** 2,
    }
    return train_and_score(
        samples, ["row_id", "site"], "faulty", features, model_path, hold_out
    )


def train_and_score(
    samples: DataFrame,
    keys: Sequence[str],
    label_col: str,
    features: Mapping[str, Column],
    model_path: str,
    hold_out: HoldOut = DEFAULT_HOLD_OUT,
) -> DataFrame:
    """Fit on the labelled samples of the training sites, save the model, and score all samples with the saved model.

    Returns the `keys` columns, which must include the site, the boolean `label_col`, `split` and `score`. If the
    training set is empty, no model is saved and every score is 0.5.
    """
    clipped = [
        greatest(least(value, lit(_MAX_INPUT)), lit(-_MAX_INPUT))
        for value in features.values()
    ]
    samples = stash(
        samples.select(*keys, label_col, *clipped).toDF(*keys, label_col, *features)
    )
    site_split = draw_test_sites(samples, hold_out)
    train_df = samples.filter(
        ~site_split.is_test() & col(label_col).isNotNull()
    ).select(
        array_to_vector(array(*features)).alias("features"),
        col(label_col).cast("double").alias("label"),
    )
    if train_df.isEmpty():
        score = lit(0.5)
    else:
        LogisticRegression(family="binomial", regParam=1e-4, maxIter=30, tol=1e-4).fit(
            train_df
        ).save(model_path)
        score = _probability_expr(
            LogisticRegressionModel.load(model_path), list(features)
        )
    return samples.select(*keys, label_col, site_split.split(), score.alias("score"))


def _probability_expr(
    model: LogisticRegressionModel, feature_cols: Sequence[str]
) -> Column:
    """Build the predicted probability as a column expression, which is several times faster than `model.transform`."""
    terms = (
        col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients.toArray())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _asinh_transform(value: Column) -> Column:
    return asinh(value / SOFT_SCALE)
