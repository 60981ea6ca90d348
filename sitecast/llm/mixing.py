"""Mix sources to target weights by capped water-filling, using only built-in DataFrame functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    inline,
    least,
    lit,
    regexp_count,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from sitecast.functions.columns import quoted
from sitecast.llm.frames import attach, store, with_position
from sitecast.operators.joins import join_lookup, measure_table_bytes
from sitecast.sources.scratch import materialize

# Cutoffs are refined on the top 8, then 20, then all bits of the sample key, so no task sorts an entire source.
_IGNORED_BITS = (56, 44, 0)


def word_count(text_col: str = "text") -> Column:
    """Count the words in a text, splitting on ASCII whitespace. Returns 0 for null."""
    return coalesce(
        regexp_count(quoted(text_col), lit(r"[^\x20\x09-\x0D]+")), lit(0)
    ).cast("bigint")


def seeded_sample_key(
    seed: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> Column:
    """Return a pseudorandom sort key that depends only on the seed, id and text. The id and text may be null."""
    return xxhash64(lit(seed), quoted(id_col), quoted(text_col))


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, with sources in code point order and null last."""
    sources = with_position(
        materialize(docs.select("source").distinct()), asc_nulls_last("source")
    )
    weight = lit([float(value) for value in cycle])[
        (col("position") % len(cycle)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: int = 2,
) -> DataFrame:
    """Compute a per-source sampling plan from one row per document with `source`, `size` and `draw` (the sample key).

    A budget of `total_share` times the total size is allocated in proportion to `weights` (source, weight). Targets
    are capped at `max_epochs` times the source's size, and the excess is redistributed until no source exceeds its cap.
    Returns one row per `source` with its `source_size`, `target`, number of full `epochs`, and the `cutoff` below
    which a sample key is selected one extra time (null if none is). The sampled size differs from the target by at
    most half a document. `doc_sizes` is scanned several times, so it should be materialized.

    A null source is treated as a regular source, and a null size as 0. Sources without a positive weight are not
    sampled, and multiple weights for a source are summed. If every source is capped, the mix is smaller than
    requested. Rows with equal sample keys, such as duplicates, are sampled equally often and count as one document
    for the error bound.
    """
    if total_share < 0 or max_epochs < 1 or max_epochs != int(max_epochs):
        raise ValueError(
            "total_share must not be negative, and max_epochs must be a whole number from 1"
        )
    doc_sizes = doc_sizes.selectExpr(
        "source", "coalesce(bigint(size), 0) AS size", "draw"
    )
    combined = doc_sizes.selectExpr("source", "size", "0D AS weight").union(
        weights.selectExpr("source", "NULL", "weight")
    )
    sources = combined.groupBy("source").agg(
        expr("sum(size) AS source_size"), expr("sum(weight) AS weight")
    )
    sources = sources.filter("source_size IS NOT NULL").withColumns(
        {
            "weight": expr("greatest(weight, 0D)"),
            "cap": col("source_size") * float(max_epochs),
        }
    )
    sources = store(sources)

    target = least(
        "cap", col("weight") * _compute_water_filling_level(sources, total_share)
    )
    epochs = expr("coalesce(floor(try_divide(target, source_size)), 0)")
    targets = sources.select(
        "source", "source_size", target.alias("target")
    ).withColumn("epochs", epochs)
    remainders = targets.selectExpr(
        "source", "target - epochs * source_size AS wanted"
    ).filter("wanted > 0")
    n_bytes = measure_table_bytes(sources)
    return join_lookup(
        targets,
        _compute_sampling_cutoffs(doc_sizes, remainders, n_bytes),
        ["source"],
        lookup_bytes=n_bytes,
    )


def count_repeats(
    docs: DataFrame, plan: DataFrame, sample_key: Column, source_col: str = "source"
) -> DataFrame:
    """Add `source_size`, `target` and `repeats`: the row's count in the mix, or 0 if its source is not in the plan."""
    allocations = plan.select(
        "source", "source_size", "target", struct("epochs", "cutoff").alias("repeats")
    )
    joined = attach(docs, col(quoted(source_col)), allocations)
    repeats = expr("int(coalesce(repeats.epochs, 0))") + when(
        sample_key < col("repeats.cutoff"), 1
    ).otherwise(0)
    return joined.withColumn("repeats", repeats)


def apply_mix(
    docs: DataFrame, plan: DataFrame, sample_key: Column, source_col: str = "source"
) -> DataFrame:
    """Build the mix by emitting each row, unchanged, the number of times given by `count_repeats`."""
    rows = docs.select(
        struct(*map(quoted, docs.columns)), quoted(source_col), sample_key
    ).toDF("row", "source", "draw")
    with_repeats = count_repeats(rows, plan, col("draw"))
    return with_repeats.select(inline(array_repeat("row", col("repeats"))))


def _compute_water_filling_level(sources: DataFrame, total_share: float) -> float:
    """Compute the size allocated per unit of weight to uncapped sources. Each pass caps at least one more source."""
    level = 0.0
    while True:
        is_capped = col("weight") * level >= col("cap")
        remaining = F.sum("source_size") * float(total_share) - F.sum(
            when(is_capped, col("cap")).otherwise(0)
        )
        next_level = sources.select(
            try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return level
        level = next_level


def _compute_sampling_cutoffs(
    doc_sizes: DataFrame, remainders: DataFrame, n_bytes: int
) -> DataFrame:
    """For each source, find the sample key below which the total document size is closest to the `wanted` column."""
    cumulative_size = F.sum("size").over(Window.partitionBy("source").orderBy("cell"))
    in_bucket = lit(True)
    for bits in _IGNORED_BITS:
        bucket = shiftright("draw", bits)
        candidates = join_lookup(
            doc_sizes, remainders.drop("size"), ["source"], "inner", n_bytes
        ).filter(in_bucket)
        buckets = candidates.groupBy("source", "wanted", bucket.alias("cell")).agg(
            F.sum("size").alias("size")
        )
        buckets = buckets.withColumn(
            "wanted", col("wanted") - (cumulative_size - col("size"))
        )
        remainders = materialize(buckets.filter("0 <= wanted AND wanted < size"))
        in_bucket = bucket == col("cell")
    return remainders.selectExpr(
        "source",
        "if(2 * wanted < size, cell, coalesce(try_add(cell, 1), cell)) AS cutoff",
    )
