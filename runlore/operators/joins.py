"""Many-to-one joins that handle skewed join keys by broadcasting or salting."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlore.frames import estimate_size_bytes
from runlore.operators.sketches import estimate_frequent_items

# Keys below this fraction of rows are left for adaptive query execution (AQE) to balance.
MIN_HOT_SHARE = 0.002
# Broadcasting up to this many keys of a few dozen bytes is cheaper than shuffling wide rows.
MAX_BROADCAST_KEYS = 1_000_000


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join where Spark underestimates size, as with arrays and task output."""
    return df.hint("merge")


def broadcast_keys_if_small(keys: DataFrame, key_count: int) -> DataFrame:
    """Hint a broadcast join for short keys if ``key_count`` is small, else a sort-merge join."""
    return (
        F.broadcast(keys)
        if key_count <= MAX_BROADCAST_KEYS
        else disable_broadcast(keys)
    )


def prefilter_if_broadcastable(
    df: DataFrame, filter_df: DataFrame, on: list[str]
) -> DataFrame:
    """Semi-join ``df`` to the keys of ``filter_df`` if broadcastable, else return it unchanged."""
    keys = filter_df.select(on)
    return df.join(F.broadcast(keys), on, "left_semi") if fits_broadcast(keys) else df


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: list[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` that has one row per key; ``how`` is inner or left.

    Small dimensions are broadcast and large ones use a salted join. Size is estimated from the
    source files, so materialise a computed dimension with ``frames.stage`` first.
    """
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), on, how)
    return salted_lookup_join(facts, dimension, on, spread_by, how)


def salted_lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: list[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Like ``lookup_join``, but never broadcasts. Use for dimensions that grow with the facts.

    Each hot key is salted across partitions in proportion to its share of the fact rows, and its
    dimension row is replicated for each salt. The salt is a hash of ``spread_by``, a column that
    varies within a key, and the input partition ID, which distributes even identical rows. Unlike a
    random salt, it assigns each row to the same partition when a task is retried.
    """
    key_hash = f"xxhash64({', '.join(on)})"
    salt_counts = _compute_hot_key_salt_counts(facts, key_hash)
    if not salt_counts:
        return facts.join(disable_broadcast(dimension), on, how)
    map_entries = ", ".join(f"{key}L, {count}" for key, count in salt_counts.items())
    salt_count_expr = f"coalesce(try_element_at(map({map_entries}), {key_hash}), 1)"
    row_hash = f"xxhash64({spread_by}, spark_partition_id())"
    salted = facts.selectExpr("*", f"int(pmod({row_hash}, {salt_count_expr})) AS salt")
    # Equal join keys only produce the same hash when their data types match.
    key_casts = {key: F.col(key).cast(facts.schema[key].dataType) for key in on}
    replicated = dimension.withColumns(key_casts).selectExpr(
        "*", f"explode(sequence(0, {salt_count_expr} - 1)) AS salt"
    )
    return salted.join(disable_broadcast(replicated), [*on, "salt"], how).drop("salt")


def _compute_hot_key_salt_counts(facts: DataFrame, key_hash: str) -> dict[int, int]:
    """Return the salt count for each hot key hash with more rows than an average partition."""
    partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = estimate_frequent_items(
        facts, key_hash, max(1 / partitions, MIN_HOT_SHARE)
    ).collect()
    salt_counts = {
        key: math.ceil(count * partitions / total) for key, count, total in hot_keys
    }
    return {
        key: salt_count for key, salt_count in salt_counts.items() if salt_count > 1
    }
