"""Helpers for measuring a query's reads and shuffles from its executed plan and stage metrics."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice, takewhile

from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from sitecast.session import session_setting

_READ_METRICS_BY_STAGE: dict[int, tuple[int, int]] = {}


def sum_scan_metric(df: DataFrame, metric: str) -> int:
    """Run a query and sum a metric, such as numOutputRows or numFiles, over its Parquet scans."""
    scans = [
        node
        for node in _get_executed_plan_nodes(df)
        if node.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply(metric).value() for scan in scans)


def describe_shuffle_schemas(df: DataFrame) -> str:
    """Run a query and return the schemas of all its shuffle exchanges as one string."""
    return " ".join(
        node.schema().catalogString()
        for node in _get_executed_plan_nodes(df)
        if node.nodeName() == "Exchange"
    )


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator) -> Iterator:
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def get_total_rows_read(spark: SparkSession) -> int:
    """Return the total rows read from files and shuffles by all tasks in the session."""
    return sum(n_rows for n_rows, _ in _get_stage_read_metrics(spark))


def get_total_bytes_read(spark: SparkSession) -> int:
    """Return the total bytes read from files by all tasks in the session."""
    return sum(n_bytes for _, n_bytes in _get_stage_read_metrics(spark))


def _get_stage_read_metrics(spark: SparkSession) -> Iterable[tuple[int, int]]:
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    no_quantiles = sc._gateway.new_array(sc._jvm.double, 0)
    stages = (
        sc._jsc.sc()
        .statusStore()
        .stageList(None, False, False, no_quantiles, None)
        .iterator()
    )
    while (
        stages.hasNext()
        and (stage := stages.next()).stageId() not in _READ_METRICS_BY_STAGE
    ):
        _READ_METRICS_BY_STAGE[stage.stageId()] = (
            stage.inputRecords() + stage.shuffleReadRecords(),
            stage.inputBytes(),
        )
    return _READ_METRICS_BY_STAGE.values()


def _get_executed_plan_nodes(df: DataFrame) -> list:
    with session_setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        query = df.select("*")
        query.collect()
        nodes = [query._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return nodes


def measure_rows_per_scan_task(
    spark: SparkSession, action: Callable[[], object], min_rows: int
) -> list[float]:
    """Run `action` and return, in stage order, the rows per task of each stage with at least `min_rows` input rows."""
    last_stage_id = max(
        (stage.stageId() for stage in islice(_iter_stages(spark), 1)), default=-1
    )
    action()
    new_stages = takewhile(
        lambda stage: stage.stageId() > last_stage_id, _iter_stages(spark)
    )
    return [
        stage.inputRecords() / stage.numTasks()
        for stage in new_stages
        if stage.inputRecords() >= min_rows
    ][::-1]


def _iter_stages(spark: SparkSession) -> Iterator:
    """Yield the session's stages, latest first."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    no_quantiles = sc._gateway.new_array(sc._jvm.double, 0)
    stages = (
        sc._jsc.sc()
        .statusStore()
        .stageList(None, False, False, no_quantiles, None)
        .iterator()
    )
    while stages.hasNext():
        yield stages.next()
