"""Helpers for building small tables and comparing results."""

import hashlib
import math
import os
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from itertools import groupby
from pathlib import Path
from unicodedata import category

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from runlore.frames import create_local_dataframe
from runlore.schemas import TABLE_SCHEMAS, schema_to_ddl

BASE_TIME = datetime(2025, 6, 1, tzinfo=UTC)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``BASE_TIME`` (2025-06-01 UTC)."""
    return BASE_TIME + timedelta(**offset)


def data_dir(name: str) -> str:
    """Return the path of the named test dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def table(
    spark: SparkSession, name: str, rows: Iterable[Mapping], **defaults: object
) -> DataFrame:
    """Build a DataFrame with a table's schema, filling missing columns with defaults or null."""
    schema = TABLE_SCHEMAS[name]
    values = [
        tuple((defaults | dict(row)).get(column) for column in schema.names)
        for row in rows
    ]
    return create_local_dataframe(spark, values, schema_to_ddl(schema))


def write_tables(data_path: Path, **tables: Iterable[Mapping]) -> str:
    """Append one Parquet file to each named table under ``data_path`` and return that path."""
    for name, rows in tables.items():
        table_path = data_path / f"{name}.parquet"
        table_path.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(
            list(rows), to_arrow_schema(TABLE_SCHEMAS[name])
        )
        # Write, then rename atomically, so a running stream never reads a partial file.
        pq.write_table(arrow_table, table_path / "_draft")
        (table_path / "_draft").rename(
            table_path / f"part-{len(list(table_path.iterdir()))}.parquet"
        )
    return str(data_path)


def read_stored_rows(data_path: str, name: str) -> list[dict]:
    """Read the rows of a test table without Spark."""
    return pq.read_table(f"{data_path}/{name}.parquet").to_pylist()


def word_counts(text: str | None) -> list[float]:
    """Compute reference hashed word counts by scanning the text character by character."""
    counts = [0.0] * 256
    for is_word, chars in groupby(
        (text or "").lower(), lambda c: category(c)[0] in "LN"
    ):
        if is_word:
            counts[hashlib.md5("".join(chars).encode()).digest()[3]] += 1
    return counts


def mean_word_piece_vector(
    text: str | None, vectors: Mapping[str, list]
) -> list[float] | None:
    """Compute the reference mean WordPiece embedding by tokenizing the text word by word."""
    tokens = []
    for word in re.findall(r"[^\W_]+", (text or "").lower()):
        pieces, remainder = [], word
        while remainder not in ("", "##"):
            prefixes = [
                remainder[:n]
                for n in range(len(remainder), 0, -1)
                if remainder[:n] in vectors
            ]
            if not prefixes:
                pieces = ["[UNK]"]
                break
            pieces, remainder = [*pieces, prefixes[0]], "##" + remainder[
                len(prefixes[0]) :
            ]
        tokens += pieces
    return (
        np.mean([vectors[token] for token in tokens], axis=0).tolist()
        if tokens
        else None
    )


def directions(
    vectors: Mapping[object, list | None], dimensions: int
) -> tuple[list, np.ndarray]:
    """Return the keys and L2-normalized values of finite, non-zero vectors of the given size."""
    arrays = {
        k: np.array(v, float) for k, v in vectors.items() if v and len(v) == dimensions
    }
    valid_vectors = {
        k: v for k, v in arrays.items() if np.isfinite(v).all() and v.any()
    }
    return list(valid_vectors), np.array(
        [v / np.linalg.norm(v) for v in valid_vectors.values()]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def collect_shuffle_stats(df: DataFrame) -> list[tuple[set[str], int]]:
    """Execute the query and return the column names and row count of each shuffle."""
    execution = df._jdf.queryExecution()
    shuffle_stats = []
    execution.executedPlan().executeCollect()
    stack = [execution.executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            row_count = node.metrics().apply("shuffleRecordsWritten").value()
            shuffle_stats.append((set(node.schema().fieldNames()), row_count))
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(n) for n in range(node.children().size())]
    return shuffle_stats


def records(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sort_rows(
        tuple(row.values()) for row in records(df.select(*columns or ["*"]))
    )


def run_sql(data_path: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables under ``data_path``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_path).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_path: str, sql: str) -> None:
    """Assert that ``df`` matches the SQL result's columns, types and rows, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(data_path, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(
        *([tuple(row.values()) for row in t.to_pylist()] for t in (actual, expected))
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _approx_equal(
            actual_row, expected_row
        ), f"{actual_row!r} != {expected_row!r}"
    assert len(actual) == len(expected)


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _get_column_types(arrow_table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list<{format_type(data_type.value_type)}>"
            if data_type.num_fields
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in arrow_table.schema]


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if isinstance(value, list | tuple):
            return 1, tuple(map(sort_key, value))
        if value is None:
            return (0,)
        return 1, round(value, 7) if isinstance(value, float) else value

    return sorted(rows, key=sort_key)


def _approx_equal(a: object, b: object) -> bool:
    if a == b:
        return True
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_approx_equal, a, b))
    return (
        isinstance(a, float)
        and isinstance(b, float)
        and math.isclose(a, b, abs_tol=1e-9)
    )
