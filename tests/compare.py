"""Helpers for comparing Spark results with DuckDB reference queries."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from wardpulse.plans.inputs_sql import WINDOWS
from wardpulse.sources.schemas import TABLE_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
    return connection


def load_reference_frame(data_dir: str, source: str = "readings") -> pd.DataFrame:
    """Compute the reference ``timed`` rows, valid ``readings`` or ``windows`` with DuckDB."""
    return (
        connect_duckdb(data_dir)
        .sql(f"WITH {WINDOWS} FROM {source}")
        .to_arrow_table()
        .to_pandas()
    )


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas with timezone-naive UTC timestamps."""
    return to_arrow(df).to_pandas()


def to_arrow(df: DataFrame) -> pa.Table:
    """Convert a Spark DataFrame to Arrow with timezone-naive UTC timestamps to match DuckDB."""
    table = df.toArrow()
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` and the DuckDB query have the same schema and rows, ignoring row order."""
    assert_same_rows(to_arrow(df), connect_duckdb(data_dir).sql(query).to_arrow_table())


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal, ignoring row order and allowing a tolerance for floats."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-10, atol=1e-10, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            actual_row, expected_row = (
                table.slice(mismatch_index, 1).to_pylist()
                for table in (actual, expected)
            )
            assert actual_row == expected_row, f"{actual_row} != {expected_row}"
