"""Join a large, potentially skewed fact table to a lookup table of unknown size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    least,
    lit,
    pmod,
)

from sitecast.functions.columns import quoted, row_hash
from sitecast.sources.scratch import materialize

# A lookup is broadcast only if its measured size does not exceed this threshold.
BROADCAST_BYTES = 32 << 20

# A key with more rows than this is salted across up to `MAX_SALTS` tasks.
ROWS_PER_SALT = 50_000
MAX_SALTS = 100_000

# Only this many of the most frequent keys are salted, which bounds the size of the hot-key broadcast. The rest are
# joined unsalted; none of them can account for more than about 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000

# Hot keys are detected from a sample containing about this many rows per salt.
_SAMPLED_PER_SALT = 50


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Perform a null-safe join on `keys` without sending all fact rows of a hot key to one task.

    The lookup's size is measured unless `lookup_bytes` is given. A small lookup is broadcast to avoid shuffling the
    fact table; a large one uses `join_salted`. `how` is left, inner, left_semi or left_anti.
    """
    if lookup_bytes is None:
        lookup_bytes = measure_table_bytes(lookup)
    if can_broadcast(lookup_bytes):
        return join_null_safe(facts, broadcast(lookup), keys, how)
    return join_salted(facts, lookup, keys, how)


def can_broadcast(n_bytes: int) -> bool:
    """Return whether `join_lookup` broadcasts a lookup of this size."""
    return n_bytes <= BROADCAST_BYTES


def join_salted(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a shuffle join that salts hot keys across tasks and replicates their lookup rows for each salt."""
    hot_keys = find_skewed_keys(facts, keys)
    if hot_keys.isEmpty():
        return join_null_safe(facts, lookup.hint("merge"), keys, how)

    def with_salt_count(table: DataFrame) -> DataFrame:
        return join_null_safe(table, broadcast(hot_keys), keys).fillna({"_n_salts": 1})

    # Derive the salt from the row hash so that it is deterministic across task retries.
    salted_facts = with_salt_count(facts).withColumn(
        "_salt", pmod(row_hash(facts), "_n_salts")
    )
    salted_lookup = with_salt_count(lookup).withColumn(
        "_salt", expr("explode(sequence(0L, _n_salts - 1))")
    )
    joined = join_null_safe(
        salted_facts.drop("_n_salts"),
        salted_lookup.drop("_n_salts").hint("merge"),
        [*keys, "_salt"],
        how,
    )
    return joined.drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform an equi-join in which null keys match each other, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def measure_table_bytes(table: DataFrame) -> int:
    """Compute the in-memory size of a table of scalar columns in a single scan."""
    var_length_cols = [
        quoted(name)
        for name, data_type in table.dtypes
        if data_type in ("string", "binary")
    ]
    row_bytes = " + ".join(
        [
            f"{fixed_row_bytes(table)}L",
            *(f"coalesce(octet_length({name}), 0)" for name in var_length_cols),
        ]
    )
    return table.selectExpr(f"coalesce(sum({row_bytes}), 0)").collect()[0][0]


def fixed_row_bytes(table: DataFrame) -> int:
    """Return the in-memory size of one row, excluding variable-length data."""
    return 8 * (len(table.columns) + 1)


def find_skewed_keys(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hot keys with their `_n_salts`. Sampling error affects partition balance, never the join result."""
    fraction = min(1.0, _SAMPLED_PER_SALT / ROWS_PER_SALT)
    n_salts = least(ceil(count("*") / (fraction * ROWS_PER_SALT)), lit(MAX_SALTS))
    estimates = (
        facts.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(n_salts.alias("_n_salts"))
    )
    return materialize(
        estimates.filter("_n_salts > 1").orderBy(desc("_n_salts")).limit(MAX_HOT_KEYS)
    )
