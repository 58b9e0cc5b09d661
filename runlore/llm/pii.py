"""Pseudonymize PII with surrogates that are consistent and unique across a corpus."""

from collections.abc import Iterator
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlore.frames import stage, stage_with_count
from runlore.llm.entities import find_entities, may_contain_entities
from runlore.llm.records import map_records
from runlore.llm.surrogates import generate_surrogate, format_surrogate
from runlore.llm.texts import select_id_and_text, map_texts
from runlore.operators.joins import lookup_join

# Candidates generated per retry pass for an entity whose first surrogate collides.
ATTEMPTS_PER_PASS = 32
# After this many passes the format is considered exhausted, and each further pass widens it.
FORMAT_PRESERVING_PASSES = 3

_ENTITIES_SCHEMA = (
    "entities array<struct<start: int, end: int, kind: string, value: string>>"
)
_SPANS_TYPE = "array<struct<start: int, end: int, kind: string>>"
_ENTITY_KEY_COLUMNS = ["kind", "value"]


def pseudonymize(documents: DataFrame, key: bytes) -> DataFrame:
    """Return ``doc_id``, the pseudonymized ``text``, and the spans and kinds of its ``surrogates``.

    Replaces email addresses, phone, card, account and identity numbers, IP addresses, credentials
    and names. All mentions of an entity get the same surrogate, formatted to match each mention.

    Every row is returned, including duplicates and rows with a null id; other columns are ignored.
    Texts without entities, including null and empty ones, are unchanged. Only texts that the
    prefilter flags as possibly containing an entity are shuffled.
    """
    if not key:
        raise ValueError("The key must not be empty.")
    texts = select_id_and_text(documents)
    screened = map_texts(
        texts,
        lambda block: [may_contain_entities(block)],
        "suspect boolean",
        keep_text=True,
    )
    candidates = stage(screened.filter("suspect").drop("suspect"))
    annotated = map_texts(
        candidates,
        lambda block: [find_entities(block)],
        _ENTITIES_SCHEMA,
        keep_text=True,
    )
    annotated = stage(annotated.withColumn("row", F.monotonically_increasing_id()))

    mentions = annotated.selectExpr("row", "inline(entities)")
    edits = (
        lookup_join(mentions, build_vault(mentions, key), _ENTITY_KEY_COLUMNS, "row")
        .groupBy("row")
        .agg(F.expr("sort_array(collect_list((start, end, kind, surrogate))) AS edits"))
    )
    with_edits = annotated.drop("entities").join(
        edits.hint("shuffle_hash"), "row", "left"
    )
    rewritten = map_records(
        with_edits,
        _apply_surrogates,
        f"doc_id bigint, text string, surrogates {_SPANS_TYPE}",
    )
    unchanged = screened.filter("NOT suspect")
    return rewritten.union(
        unchanged.selectExpr("doc_id", "text", f"CAST(array() AS {_SPANS_TYPE})")
    )


def build_vault(entities: DataFrame, key: bytes) -> DataFrame:
    """Return the ``kind``, ``value`` and ``surrogate`` of each distinct entity.

    The result is as sensitive as the corpus. Within a kind, surrogates are unique and never equal a
    real value. Given names are not identifying, so for them only the name's own value is excluded.
    Collisions are resolved in favour of the earliest attempt, then the smallest value.
    """
    pending = originals = stage(entities.select(_ENTITY_KEY_COLUMNS).distinct())
    reserved = originals.filter("kind != 'given_name'").toDF("kind", "surrogate")
    vault = originals.selectExpr("*", "value AS surrogate").limit(0)
    for pass_index in count():
        schema = "kind string, value string, attempt int, surrogate string"
        candidates = map_records(
            pending, partial(_propose_surrogates, key=key, number=pass_index), schema
        )
        available = candidates.filter("surrogate != value").join(
            reserved, ["kind", "surrogate"], "left_anti"
        )
        claims = available.groupBy("kind", "surrogate").agg(
            F.expr("min((attempt, value)) AS claim")
        )
        assigned = stage(
            claims.groupBy("kind", F.expr("claim.value AS value")).agg(
                F.expr("min_by(surrogate, claim.attempt) AS surrogate")
            )
        )
        vault = vault.union(assigned)
        reserved = reserved.union(assigned.drop("value"))
        pending, n_pending = stage_with_count(
            pending.join(assigned, _ENTITY_KEY_COLUMNS, "left_anti")
        )
        if not n_pending:
            return vault


def _propose_surrogates(
    entities: Iterator[dict], key: bytes, number: int
) -> Iterator[dict]:
    last_attempt = number * ATTEMPTS_PER_PASS
    widening = max(0, number + 1 - FORMAT_PRESERVING_PASSES)
    for entity in entities:
        for attempt in range(
            max(0, last_attempt - ATTEMPTS_PER_PASS + 1), last_attempt + 1
        ):
            surrogate = generate_surrogate(
                key, entity["kind"], entity["value"], attempt, widening
            )
            yield entity | {"attempt": attempt, "surrogate": surrogate}


def _apply_surrogates(documents: Iterator[dict]) -> Iterator[dict]:
    for document in documents:
        text = document["text"]
        parts = []
        spans = []
        cursor = 0
        shift = 0
        for edit in document["edits"] or ():
            start, end, kind, surrogate = edit.values()
            replacement = format_surrogate(kind, text[start:end], surrogate)
            parts += [text[cursor:start], replacement]
            spans.append((start + shift, start + shift + len(replacement), kind))
            cursor = end
            shift = shift + len(replacement) - (end - start)
        rewritten = "".join(parts) + text[cursor:]
        yield {"doc_id": document["doc_id"], "text": rewritten, "surrogates": spans}
