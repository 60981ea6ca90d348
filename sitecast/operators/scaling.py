"""Feature standardisation, using statistics that are fitted once, stored and applied to later readings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    inline,
    lit,
    stddev_pop,
    struct,
    transform,
    when,
)

from sitecast.functions.columns import quoted
from sitecast.functions.values import is_finite
from sitecast.operators.samples import feature_vector


def fit_scales(readings: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per `feature` with its `position`, mean (`centre`) and population standard deviation (`spread`).

    Only finite values are used. A constant feature gets a spread of 1, and a feature with no finite values gets a
    centre of 0 and a spread of 1.
    """
    vector = feature_vector(readings, features)

    def build_stats(position: int, feature: str) -> Column:
        value = when(is_finite(vector[position]), vector[position])
        has_variance = F.min(value) < F.max(value)
        return struct(
            lit(position).alias("position"),
            lit(feature).alias("feature"),
            when(has_variance, avg(value))
            .otherwise(coalesce(F.min(value), lit(0.0)))
            .alias("centre"),
            when(has_variance & (stddev_pop(value) > 0), stddev_pop(value))
            .otherwise(1.0)
            .alias("spread"),
        )

    scales = array(
        *(build_stats(position, feature) for position, feature in enumerate(features))
    )
    return readings.agg(scales.alias("scales")).select(inline("scales"))


@dataclass(frozen=True)
class FeatureScales:
    """Scaling statistics from `fit_scales`, in feature order."""

    features: tuple[str, ...]
    centres: tuple[float, ...]
    spreads: tuple[float, ...]

    @classmethod
    def of(cls, scales: DataFrame) -> FeatureScales:
        _, *columns = zip(
            *sorted(scales.select("position", "feature", "centre", "spread").collect())
        )
        return cls(*columns)

    def apply(self, readings: DataFrame) -> DataFrame:
        """Standardise each feature as (value - centre) / spread. Missing and infinite values are unchanged."""
        stats = zip(self.features, self.centres, self.spreads)
        return readings.withColumns(
            {name: (col(quoted(name)) - mean) / stddev for name, mean, stddev in stats}
        )

    def undo(self, tensor: Column | str) -> Column:
        """Inverse-transform a scaled (steps, features) tensor, such as a forecast, to its original units."""
        means = lit(list(self.centres))
        stddevs = lit(list(self.spreads))
        return transform(
            tensor,
            lambda step: transform(
                step, lambda value, i: value * stddevs[i] + means[i]
            ),
        )
