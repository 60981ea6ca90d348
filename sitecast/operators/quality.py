"""Data quality checks for the archive: duplicates, gaps, stuck sensors and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    lit,
    when,
    xxhash64,
    year,
)

from sitecast.functions.dates import HOURS_PER_DAY, to_hour_index, from_hour_index
from sitecast.functions.values import is_finite
from sitecast.operators.hourly import (
    READING_KEY,
    SITE_HOUR,
    filter_valid_keys,
    hourly_values,
    load_order,
    filter_valid_readings,
    filter_by_measure,
)
from sitecast.operators.joins import join_lookup
from sitecast.operators.runs import find_runs
from sitecast.operators.windows import assign_hour_blocks, hour_block_window
from sitecast.sources.scratch import materialize

# An HLL sketch with 2 ** 14 registers has a standard error below one percent.
_SKETCH_BITS = 14


def find_duplicate_hours(observations: DataFrame) -> DataFrame:
    """Return hours with multiple rows, with their distinct finite value count and first and last loaded values.

    Duplicates are detected from daily aggregates, so only the rows of duplicated hours are shuffled.
    """
    readings = filter_valid_readings(observations).select(
        *READING_KEY, "value", "loaded_at", "row_id"
    )
    day_key = ["site", "date", "measure"]
    duplicate_mask = " + ".join(
        f"if(count_if(start_hour = {hour}) > 1, {1 << hour}, 0)"
        for hour in range(HOURS_PER_DAY)
    )
    duplicate_days = materialize(
        readings.groupBy(*day_key)
        .agg(expr(f"{duplicate_mask} AS repeats"))
        .filter("repeats != 0")
    )
    versions = (
        join_lookup(readings, duplicate_days, day_key, "inner")
        .filter("bit_get(repeats, start_hour) = 1")
        .groupBy(*READING_KEY, when(is_finite("value"), col("value")).alias("value"))
        .agg(
            expr("count(*) AS n_rows"),
            F.min(load_order()).alias("first"),
            F.max(load_order()).alias("last"),
        )
    )
    return (
        versions.groupBy(*READING_KEY)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("value").alias("n_values"),
            expr("min_by(value, if(value IS NULL, NULL, first)) AS first_value"),
            expr("max_by(value, if(value IS NULL, NULL, last)) AS last_value"),
        )
        .select(
            "measure", *SITE_HOUR, "n_rows", "n_values", "first_value", "last_value"
        )
    )


def find_reading_gaps(observations: DataFrame) -> DataFrame:
    """Return the gaps between successive hours with a finite value, per measure and site.

    Each day is first aggregated to a bitmask of its hours, so the window scans at most 366 rows per series per year.
    """
    daily_masks = (
        filter_by_measure(observations)
        .groupBy("measure", "site", "date")
        .agg(bit_or(filter_valid_keys()).alias("mask"))
        .select(
            "measure", "site", "mask", to_hour_index("date", lit(0)).alias("midnight")
        )
    )

    def last_hour_sql(mask: str) -> str:
        """Return SQL for the hour index of the mask's highest set bit, which is null if no bit is set."""
        return f"midnight + length(bin(nullif({mask}, 0))) - 1"

    prev_last_hour = lag(expr(last_hour_sql("mask"))).over(
        Window.partitionBy("site", "measure").orderBy("midnight")
    )
    # A gap can only end at an hour that is present while the day's previous hour is not.
    candidate_gap_ends = (
        "filter(sequence(0, 23), hour -> bit_get(mask & ~shiftleft(mask, 1), hour) = 1)"
    )
    return (
        daily_masks.withColumn("last_before_today", prev_last_hour)
        .selectExpr("*", f"explode({candidate_gap_ends}) AS hour")
        .selectExpr(
            "measure",
            "site",
            f"coalesce({last_hour_sql('mask & (shiftleft(1, hour) - 1)')}, last_before_today) AS before",
            "midnight + hour AS after",
        )
        .filter("after - before > 1")
        .select(
            "measure",
            "site",
            *from_hour_index(col("before"), "before_date", "before_hour"),
            *from_hour_index(col("after"), "after_date", "after_hour"),
            expr("after - before - 1 AS missing_hours"),
        )
    )


def interpolate_gaps(observations: DataFrame, max_gap_hours: int = 8) -> DataFrame:
    """Return hourly values with gaps of at most `max_gap_hours` filled by linear interpolation.

    `gap_hours` is the gap length for interpolated rows and 0 for observed rows.
    """
    if max_gap_hours < 0:
        raise ValueError("The longest gap to fill cannot be negative")
    hourly = hourly_values(observations).select(
        "measure", "site", to_hour_index().alias("hour"), "value"
    )
    block_window = hour_block_window("measure", "site")
    lead_cols = {
        "gap": lead("hour").over(block_window) - col("hour") - 1,
        "next_value": lead("value").over(block_window),
    }
    weight = col("step") / (col("gap") + 1)
    interpolated = when(
        col("step") > 0, col("value") * (1 - weight) + col("next_value") * weight
    )
    return (
        assign_hour_blocks(hourly, after=max_gap_hours + 1)
        .withColumns(lead_cols)
        .filter("_own")
        .withColumn(
            "step", expr(f"explode(sequence(0, if(gap <= {max_gap_hours}, gap, 0)))")
        )
        .select(
            "measure",
            "site",
            *from_hour_index(col("hour") + col("step")),
            interpolated.otherwise(col("value")).alias("value"),
            expr("int(if(step > 0, gap, 0)) AS gap_hours"),
        )
    )


def find_stuck_runs(observations: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find runs of at least `min_hours` consecutive hours with the same value.

    Runs of zeros are excluded because they are normal for measures such as rain.
    """
    non_zero = hourly_values(observations).filter("value != 0")
    hourly = non_zero.select("site", "measure", "value", to_hour_index().alias("hour"))
    block_window = hour_block_window("site", "measure")
    value = col("value")
    # Few values equal an adjacent one, so filtering first greatly reduces the input to run detection.
    candidates = (
        assign_hour_blocks(hourly, before=1, after=1)
        .withColumn(
            "repeats",
            (value == lag(value).over(block_window))
            | (value == lead(value).over(block_window)),
        )
        .filter(f"_own AND (repeats OR {min_hours} = 1)")
        .select(*hourly.columns)
    )
    runs = find_runs(candidates, ["site", "measure", "value"], min_hours=min_hours)
    return runs.select(
        "measure", "site", *from_hour_index(col("first_hour")), "n_hours", "value"
    )


def coverage_rollup(observations: DataFrame) -> DataFrame:
    """Count rows, distinct hours and finite-valued hours by measure, site and year, with subtotals per `level`."""
    daily_counts = (
        filter_valid_readings(observations)
        .groupBy("measure", "site", "date")
        .agg(
            expr("count(*) AS n_rows"),
            bit_count(bit_or(filter_valid_keys())).alias("n_hours"),
            bit_count(
                bit_or(when(is_finite("value"), filter_valid_keys()).otherwise(0))
            ).alias("n_valued_hours"),
        )
        .withColumn("year", year("date"))
    )
    count_cols = ("n_rows", "n_hours", "n_valued_hours")
    return (
        daily_counts.rollup("measure", "site", "year")
        .agg(
            expr(
                "array('year', 'site', 'measure', 'all')[bit_count(grouping_id())] AS level"
            ),
            *(F.sum(name).alias(name) for name in count_cols),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .select(
            "level", "measure", "site", "year", *count_cols, "first_date", "last_date"
        )
    )


def approximate_coverage(observations: DataFrame) -> DataFrame:
    """Estimate distinct sites and site-hours per measure and year. A null year holds the total across years."""
    yearly_sketches = (
        filter_valid_readings(observations)
        .groupBy("measure", year("date").alias("year"))
        .agg(
            expr("count(*) AS n_rows"),
            hll_sketch_agg("site", _SKETCH_BITS).alias("sites"),
            hll_sketch_agg(xxhash64(*SITE_HOUR), _SKETCH_BITS).alias("site_hours"),
        )
    )
    return yearly_sketches.groupingSets(
        [["measure", "year"], ["measure"]], "measure", "year"
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("sites")).alias("approx_sites"),
        hll_sketch_estimate(hll_union_agg("site_hours")).alias("approx_site_hours"),
    )
