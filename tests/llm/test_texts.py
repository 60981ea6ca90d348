from __future__ import annotations

import pyarrow as pa

from sitecast.llm.texts import SLICE_BYTES, limit_arrow_batch_size

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_arrow_batches_stay_within_byte_limit(spark):
    def measure_batch_sizes(batches):
        yield pa.record_batch({"n_bytes": [batch.nbytes for batch in batches]})

    session = spark.newSession()
    limit_arrow_batch_size(session)
    texts = session.range(0, 3000, 1, 1).selectExpr("repeat('word ', 2000) AS text")
    batch_sizes = [
        row.n_bytes
        for row in texts.mapInArrow(measure_batch_sizes, "n_bytes bigint").collect()
    ]
    assert len(batch_sizes) == 3 and max(batch_sizes) <= SLICE_BYTES


def test_configured_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(BATCH_SETTING, "100m")
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_SETTING) == "100m"
