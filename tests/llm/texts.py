"""Helpers for building test documents. All texts in these tests are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import table
from tests.compare import to_arrow, assert_same_rows
from wardpulse.sources.scratch import materialise

# Column names that operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "component_id count cut doc features fingerprint hash ids kept length member n_words offset "
    "passages piece place row score sequence_id size stratum text_hash token toxic trusted words"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "a",
    "\0",
    "Ünï 😀\u00a0x\u2028y\u0085z",
    "İI ẞ\u0301",
]


def generate_words(count: int, seed: object) -> list[str]:
    """Generate random words, with a distinct, reproducible sequence for each seed."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("aeioulnrstdkm", k=rng.randint(4, 9))) for _ in range(count)
    ]


def text(count: int, seed: object) -> str:
    """Return the output of ``generate_words`` as a space-separated string."""
    return " ".join(generate_words(count, seed))


def documents(spark: SparkSession, rows: Mapping | Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from IDs and texts, with extra columns to expose name collisions."""
    pairs = rows.items() if isinstance(rows, Mapping) else rows
    docs = table(spark, pairs, "doc_id bigint, text string").coalesce(3)
    return docs.withColumns(
        {"lang": F.lit("en")} | dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )


def with_edge_case_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Assign IDs to texts and add edge-case texts, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (0, "same id, other text"), (None, "no id")]


def read_stored_texts(data_dir: str) -> list[tuple]:
    """Read (doc_id, text) pairs from ``documents.parquet`` in ``data_dir``."""
    docs = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def assert_matches_statement(
    result: DataFrame, statement: str, docs: DataFrame
) -> None:
    """Assert that ``result`` matches a DuckDB query over ``documents`` on that query's columns."""
    connection = duckdb.connect()
    connection.register("documents", docs.select("doc_id", "text").toArrow())
    expected = connection.sql(statement).to_arrow_table()
    assert_same_rows(to_arrow(result.select(*expected.schema.names)), expected)


def assert_no_python_udfs(rows: DataFrame, capsys) -> None:
    """Fail on Python UDFs or Cartesian/nested-loop joins in this or any previously printed plan."""
    rows.explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def explain_and_materialise(rows: DataFrame) -> DataFrame:
    """Print an intermediate DataFrame's plan before materialisation truncates its lineage."""
    rows.explain()
    return materialise(rows)
