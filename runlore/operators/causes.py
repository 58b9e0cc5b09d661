"""Cross-job error analysis: frequent errors, similar errors and co-occurring failures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlore.frames import materialize
from runlore.functions.text import error_signature
from runlore.operators.components import connected_components, links_by_shared_key
from runlore.operators.joins import lookup_join, salted_lookup_join
from runlore.operators.run_stats import IS_FAILED, filter_runs_with_errors
from runlore.operators.sketches import estimate_frequent_items

MIN_FAMILY_WORDS = 4


def frequent_errors(runs: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Estimate counts for messages that make up roughly ``min_support`` or more of all errors."""
    return estimate_frequent_items(
        filter_runs_with_errors(runs), "error_message", min_support
    ).selectExpr(
        "item AS error_message", "count AS occurrences", "total AS total_errors"
    )


def error_signatures(runs: DataFrame) -> DataFrame:
    """Aggregate errors by signature, merging messages that differ in numbers or stack trace."""
    per_message = (
        filter_runs_with_errors(runs)
        .groupBy("error_message", "job_id")
        .agg(
            F.expr("count(*) AS occurrences"),
            F.expr("min(start_time) AS first_seen"),
            F.expr("max(start_time) AS last_seen"),
            F.expr("min(run_id) AS example_run_id"),
        )
    )
    return per_message.groupBy(error_signature("error_message").alias("signature")).agg(
        F.expr("sum(occurrences) AS occurrences"),
        F.expr("count(DISTINCT job_id) AS job_count"),
        F.expr("count(DISTINCT error_message) AS variants"),
        F.expr("min(first_seen) AS first_seen"),
        F.expr("max(last_seen) AS last_seen"),
        F.expr("min(example_run_id) AS example_run_id"),
    )


def error_families(runs: DataFrame) -> DataFrame:
    """Assign each signature to a family: its connected component under one-word substitutions."""
    signatures = materialize(
        filter_runs_with_errors(runs)
        .groupBy(error_signature("error_message").alias("signature"))
        .agg(F.expr("count(*) AS occurrences"))
        .selectExpr("*", "monotonically_increasing_id() AS node")
    )
    edges = links_by_shared_key(
        _leave_one_out_fingerprints(signatures), ["blank", "high", "low"], "node"
    )
    members = signatures.join(connected_components(edges), "node", "left").selectExpr(
        "node", "signature", "occurrences", "coalesce(component, node) AS component"
    )
    families = members.groupBy("component").agg(
        F.expr("min(signature) AS family"),
        F.expr("count(*) AS family_size"),
        F.expr("sum(occurrences) AS family_occurrences"),
    )
    with_family = salted_lookup_join(members, families, ["component"], spread_by="node")
    return with_family.drop("component", "node")


def _leave_one_out_fingerprints(signatures: DataFrame) -> DataFrame:
    """For each word position ``blank``, compute a 128-bit fingerprint of the remaining words.

    Signatures that differ only at that position share a fingerprint, which avoids pairwise
    comparison. A fingerprint is the XOR of (position, word) hashes, so removing a word takes one
    more XOR and the cost stays linear in the signature length.
    """

    def word_hash_sql(half: str, word: str, position: str) -> str:
        return f"xxhash64('{half}', {position}, {word})"

    def signature_hash_sql(half: str) -> str:
        hashes = f"transform(words, (w, i) -> {word_hash_sql(half, 'w', 'i')})"
        return f"aggregate({hashes}, 0L, (x, y) -> x ^ y) AS {half}"

    halves = ("high", "low")
    return (
        signatures.selectExpr("node", "split(signature, ' ') AS words")
        .filter(f"size(words) >= {MIN_FAMILY_WORDS}")
        .selectExpr("node", "words", *map(signature_hash_sql, halves))
        .selectExpr("node", *halves, "posexplode(words) AS (blank, word)")
        .selectExpr(
            "node",
            "blank",
            *(f"{h} ^ {word_hash_sql(h, 'word', 'blank')} AS {h}" for h in halves),
        )
    )


def co_failure_groups(runs: DataFrame) -> DataFrame:
    """Transitively group jobs that failed with the same message in the same clock hour."""
    incidents = materialize(
        filter_runs_with_errors(runs)
        .filter(f"{IS_FAILED} AND start_time IS NOT NULL")
        .selectExpr(
            "unhex(sha2(error_message, 256)) AS message_digest",
            "date_trunc('hour', start_time) AS hour",
            "job_id",
        )
        .distinct()
    )
    edges = links_by_shared_key(incidents, ["message_digest", "hour"], "job_id")
    members = connected_components(edges)
    groups = members.groupBy("component").agg(
        F.expr("min(node) AS group_id"), F.expr("count(*) AS group_size")
    )
    with_group = lookup_join(members, groups, ["component"], spread_by="node")
    return with_group.selectExpr("node AS job_id", "group_id", "group_size")
