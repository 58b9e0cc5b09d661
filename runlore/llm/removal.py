"""Apply keep/drop decisions from deduplication to the source documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlore.frames import stage_with_count
from runlore.operators.joins import broadcast_keys_if_small
from runlore.operators.ranking import first_per_group

# Distinguishes rows with a duplicate or null id.
TEXT_KEY = "xxhash64(text, doc_id IS NULL) AS text_key"
_JOIN_KEYS = ["id_key", "text_key"]
_ID_KEY = "coalesce(bigint(doc_id), 0) AS id_key"


def filter_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked ``kept``, given per-row decisions by ``doc_id`` and ``text_key``.

    At most one row is kept for each id and text. All columns are preserved, whatever their names.
    Only the keys of the rows to remove are joined, so no text is shuffled as long as those keys
    are few enough to broadcast.
    """
    grouped = decisions.selectExpr(_ID_KEY, "text_key", "kept").groupBy(_JOIN_KEYS)
    key_stats = grouped.agg(
        F.expr("any(kept) AS one_stays"), F.expr("count(*) AS copies")
    )
    drop_keys, count = stage_with_count(key_stats.filter("copies > 1 OR NOT one_stays"))
    keyed = documents.selectExpr("struct(*) AS document", _ID_KEY, TEXT_KEY)
    retained = keyed.join(
        broadcast_keys_if_small(drop_keys.select(_JOIN_KEYS), count),
        _JOIN_KEYS,
        "left_anti",
    )
    duplicate_keys = drop_keys.filter("one_stays").select(_JOIN_KEYS)
    if not duplicate_keys.isEmpty():
        duplicates = keyed.join(
            broadcast_keys_if_small(duplicate_keys, count), _JOIN_KEYS, "left_semi"
        )
        retained = retained.unionByName(
            first_per_group(duplicates, _JOIN_KEYS, [F.to_json("document")])
        )
    return retained.select("document.*")
