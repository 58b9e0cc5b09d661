"""Small test corpora. All texts, including the toxic words, are synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from runlore.frames import create_local_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score kept path row label document text_key id_key identity epoch node start spans target"
).split()
SYLLABLES = {
    "en": "th he in er an ing ly wh ou st".split(),
    "de": "sch ung ein ich keit ä ü ge be tz".split(),
    "nl": "sch ij oe aa ee lijk ge be en ui".split(),
    "fr": "eau oi é è ment ou ai que eux ç".split(),
    "es": "ción ñ ado os as que ie ll í mente".split(),
    "ru": "ов ен ст ко ра ни то ль ый ще".split(),
}
TOXIC_WORDS = ("grobnar", "grobnix", "grobnul", "zwerk")


def generate_text(rng: Random, num_words: int, lang: str = "en") -> str:
    """Generate random words, each made of one to four syllables from the given language."""
    syllables = SYLLABLES[lang]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words)


def replace_random_words(
    rng: Random, text: str, count: int, vocab: tuple[str, ...] = ()
) -> str:
    """Replace ``count`` random words with words from ``vocab``, or unseen tokens if it is empty."""
    words = text.split()
    for index in rng.sample(range(len(words)), count):
        words[index] = rng.choice(vocab) if vocab else f"x{rng.getrandbits(40)}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples with optional language and source."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "") or None)
        for row in rows
    ]
    return create_local_dataframe(spark, full_rows, DOCUMENT_SCHEMA)


LONG_TEXT = generate_text(Random(0), 150_000)
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, ""),
    (3, " \t\n"),
    (4, "the same row twice"),
    (4, "the same row twice"),
    (None, "a row that has no id"),
    (5, LONG_TEXT),
    (6, "😀 Ünï\u00a0çödé \0 123", "de", None),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, blank and long texts, a duplicate and conflicting columns."""
    extra_cols = [f"'mine' AS {name}" for name in CONFLICTING_COLUMNS]
    return documents(spark, EDGE_CASE_ROWS).selectExpr("*", *extra_cols).coalesce(3)


def write_corpus(folder: Path, **tables: DataFrame | dict) -> str:
    """Write tables in the Parquet layout the built-in queries expect, and return the directory."""
    for name, data in tables.items():
        table = data.toArrow() if isinstance(data, DataFrame) else pa.table(data)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
