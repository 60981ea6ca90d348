from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, xxhash64

from sitecast.llm import mixing
from sitecast.operators import joins
from tests.compare import collect_sorted_rows
from tests.llm.corpora import make_numbered_documents, add_conflicting_columns


def make_sized_documents(spark, rows):
    df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], "doc_id int, source string, size int"
    )
    return df.withColumn("draw", xxhash64("doc_id")).checkpoint()


def weights(spark, *rows):
    return spark.createDataFrame(rows, "source string, weight double")


def test_word_count_splits_on_ascii_whitespace_only(spark):
    texts = [None, "", " \t\r\n", "a\vb\fc  d", "a\xa0b\x1cc", "ab " * 200_000]
    assert [
        n
        for _, n in collect_sorted_rows(
            make_numbered_documents(spark, texts), "doc_id", mixing.word_count()
        )
    ] == [0, 0, 0, 4, 1, 200_000]


def test_weights_cycle_over_sources_in_code_point_order(spark):
    weights_df = mixing.cyclic_weights(
        make_sized_documents(
            spark, [(name, 1) for name in ["é", None, "b", "B", "b", "", "z"]]
        ),
        (5, 2, 1),
    )
    assert dict(weights_df.collect()) == {
        "": 5,
        "B": 2,
        "b": 1,
        "z": 5,
        "é": 2,
        None: 1,
    }


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    docs_df = make_sized_documents(
        spark,
        [("a", 10), ("b", 150), ("c", 420), (None, 410), ("idle", 10), ("void", None)],
    )
    weights_df = weights(
        spark,
        ("a", 5.0),
        ("b", 1.0),
        ("b", 1.0),
        ("c", 2.0),
        (None, 1.0),
        ("void", 3.0),
        ("absent", 9.0),
    )
    targets = dict(
        collect_sorted_rows(
            mixing.plan_mix(docs_df, weights_df, total_share=1.1), "source", "target"
        )
    )
    assert targets == pytest.approx(
        {"a": 20, "b": 300, "c": 520, None: 260, "idle": 0, "void": 0}
    )
    targets = dict(
        collect_sorted_rows(
            mixing.plan_mix(docs_df, weights_df, total_share=9, max_epochs=3),
            "source",
            "target",
        )
    )
    assert targets == {"a": 30, "b": 450, "c": 1260, None: 1230, "idle": 0, "void": 0}


@pytest.mark.parametrize("seed", range(3))
def test_targets_match_iterative_clamping(spark, seed):
    rng = random.Random(seed)
    sizes = {str(n): int(rng.lognormvariate(5, 2)) for n in range(30)}
    source_weights = {source: rng.choice([5.0, 2.0, 1.0]) for source in sizes}
    clamped = {}
    while True:
        unclamped = sizes.keys() - clamped.keys()
        scale = (1.5 * sum(sizes.values()) - sum(clamped.values())) / sum(
            source_weights[source] for source in unclamped
        )
        if not (
            over_cap := [
                source
                for source in unclamped
                if source_weights[source] * scale > 2 * sizes[source]
            ]
        ):
            break
        clamped[over_cap[0]] = 2 * sizes[over_cap[0]]
    plan_df = mixing.plan_mix(
        make_sized_documents(spark, sizes.items()),
        weights(spark, *source_weights.items()),
        total_share=1.5,
    )
    expected = {
        source: source_weights[source] * scale for source in unclamped
    } | clamped
    assert dict(collect_sorted_rows(plan_df, "source", "target")) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_samples_each_source_to_its_target_in_draw_order(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(7)
    docs_df = make_sized_documents(
        spark,
        [
            (rng.choice(["hot", "hot", "a", None]), rng.randint(0, 90))
            for _ in range(5000)
        ],
    )
    plan_df = mixing.plan_mix(
        docs_df, weights(spark, ("hot", 1.0), ("a", 1.5), (None, 1.0))
    )
    repeats_df = mixing.count_repeats(docs_df, plan_df, col("draw"))
    assert "Python" not in repeats_df._jdf.queryExecution().executedPlan().toString()
    for _, group in (
        repeats_df.orderBy("draw").toPandas().groupby("source", dropna=False)
    ):
        assert (
            group["repeats"].is_monotonic_decreasing and group["repeats"].nunique() == 2
        )
        assert abs(group["size"] @ group["repeats"] - group["target"].iloc[0]) <= 45


def test_mixing_repeats_rows_unchanged(spark):
    unique_df = make_sized_documents(spark, [("a", 5), ("b", 5), ("c", 10)])
    docs_df = add_conflicting_columns(
        unique_df.union(unique_df), "repeats", "target", "row"
    )
    plan_df = mixing.plan_mix(docs_df, weights(spark, ("a", 1.0), ("c", 1.0)))
    expected = [
        row
        for row in collect_sorted_rows(docs_df)
        for _ in range({"a": 2, "b": 0, "c": 1}[row[1]])
    ]
    assert (
        collect_sorted_rows(mixing.apply_mix(docs_df, plan_df, col("draw"))) == expected
    )
    repeats_df = mixing.count_repeats(
        add_conflicting_columns(unique_df, "_share", "epochs"), plan_df, col("draw")
    )
    assert collect_sorted_rows(repeats_df, "_share", "epochs", "repeats") == [
        ("_share", "epochs", n) for n in range(3)
    ]
