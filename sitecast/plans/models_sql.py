"""DuckDB reference queries for the baselines in `models`. Fitted models have no SQL equivalent."""

from sitecast.plans.shared_sql import HOURLY_VALUES, build_consecutive_hours_sql

BASELINE_FORECAST_ERRORS = f"""
WITH {HOURLY_VALUES},
guesses AS (
    SELECT lead_hours, steps[24 + lead_hours] AS actual,
        steps[24] AS "last", steps[lead_hours] AS yesterday, list_avg(steps[1:24]) AS mean
    FROM (SELECT steps, unnest(range(1, 25))::INT AS lead_hours FROM {build_consecutive_hours_sql("particles", "value", 48)}))
SELECT method, lead_hours, count(*) AS n_samples,
    avg(abs(actual - guess)) AS mae, sqrt(avg((actual - guess) ** 2)) AS rmse
FROM (UNPIVOT guesses ON "last", yesterday, mean INTO NAME method VALUE guess) GROUP BY ALL"""

SMOOTHING_FORECAST_FIT = f"""
WITH {HOURLY_VALUES},
series AS (
    SELECT *, unnest([10, 30, 50, 70, 90]) AS alpha_percent
    FROM (SELECT site, list([value, 0] ORDER BY hour) AS hours FROM particles GROUP BY site)),
fits AS (
    SELECT *, list_reduce(hours, lambda fit, next: [
        fit[1] + alpha_percent / 100 * (next[1] - fit[1]), fit[2] + (next[1] - fit[1]) ** 2]) AS fit
    FROM series)
SELECT site, alpha_percent, len(hours) AS n_hours, fit[1] AS forecast, sqrt(fit[2] / nullif(len(hours) - 1, 0)) AS rmse
FROM fits"""
