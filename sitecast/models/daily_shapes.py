"""Clustering of the daily patterns in a (site, hour, value) series with MLlib's k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from sitecast.functions.dates import HOURS_PER_DAY, from_hour_index
from sitecast.sources.scratch import materialize
from sitecast.sources.tables import write_table


def daily_shapes(series: DataFrame) -> DataFrame:
    """Return the `shape` of each site and day: its 24 hourly values normalised by `peak_value`.

    Incomplete days and days without a positive peak are dropped.
    """
    hours = range(HOURS_PER_DAY)
    normalised_sql = ", ".join(f"at_{hour} / peak_value" for hour in hours)
    return (
        series.select("site", *from_hour_index(col("hour")), "value")
        .groupBy("site", "date")
        .agg(
            expr("count(*) AS n_hours"),
            F.max("value").alias("peak_value"),
            *(
                expr(f"max(if(start_hour = {hour}, value, NULL)) AS at_{hour}")
                for hour in hours
            ),
        )
        .filter(f"n_hours = {HOURS_PER_DAY} AND peak_value > 0")
        .selectExpr("site", "date", "peak_value", f"array({normalised_sql}) AS shape")
    )


def cluster_daily_shapes(
    series: DataFrame, centres_path: str, n_clusters: int = 4, seed: int = 42
) -> DataFrame:
    """Assign each daily shape a `cluster` and its `distance` to the cluster centre, and save the centres."""
    shapes = materialize(daily_shapes(series))
    first_row = shapes.first()
    # MLlib's k-means fails on fewer than two distinct points.
    if (
        first_row is None
        or shapes.filter(col("shape") != lit(first_row.shape)).isEmpty()
    ):
        clustered = shapes.withColumn("cluster", lit(0))
    else:
        vectors = shapes.withColumn("features", array_to_vector(col("shape")))
        model = KMeans(
            k=n_clusters, seed=seed, maxIter=50, tol=5e-3, predictionCol="cluster"
        ).fit(vectors)
        clustered = model.transform(vectors)

    hours = range(HOURS_PER_DAY)
    mean_shape = expr(
        f"array({', '.join(f'avg(shape[{hour}])' for hour in hours)}) AS centre"
    )
    centres = write_table(
        clustered.groupBy("cluster").agg(expr("count(*) AS n_days"), mean_shape),
        centres_path,
    )
    squared_distance_sql = " + ".join(
        f"pow(shape[{hour}] - centre[{hour}], 2)" for hour in hours
    )
    # Safe to broadcast: there are at most `n_clusters` centres.
    return clustered.join(broadcast(centres), "cluster").selectExpr(
        "site",
        "date",
        "peak_value",
        "cluster",
        f"sqrt({squared_distance_sql}) AS distance",
    )
