"""Helpers for comparing Spark results with equivalent DuckDB queries."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from wardline.sources.tables import SCHEMAS, table_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'"
        )
    return connection


def _canonicalize(table: pa.Table) -> tuple[list[tuple[str, str]], pa.Table]:
    """Return the schema and the table with nested values serialized as JSON, sorted by non-double columns first."""
    relation = duckdb.connect().from_arrow(table)
    schema = list(zip(relation.columns, map(str, relation.types)))
    columns = [
        f'to_json("{name}")::VARCHAR AS "{name}"' if "[" in dtype else f'"{name}"'
        for name, dtype in schema
    ]
    sort_keys = [f'"{name}"' for name, dtype in schema if dtype != "DOUBLE"]
    sort_keys += [f'"{name}"::FLOAT' for name, dtype in schema if dtype == "DOUBLE"]
    sort_keys = [f"TRY({key})" for key in sort_keys]
    return (
        schema,
        relation.select(", ".join(columns))
        .order(", ".join(sort_keys))
        .to_arrow_table(),
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order. Doubles use a tolerance because summation order varies."""
    (actual_schema, actual), (expected_schema, expected) = _canonicalize(
        actual
    ), _canonicalize(expected)
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name, dtype in actual_schema:
        left, right = actual[name], expected[name]
        if dtype == "DOUBLE":
            is_equal = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-7
            )
        else:
            is_equal = pc.equal(left, right).fill_null(False).to_numpy()
        mismatches = np.flatnonzero(
            ~(is_equal | pc.and_(left.is_null(), right.is_null()).to_numpy())
        )
        if len(mismatches):
            row_idx = mismatches[:1]
            raise AssertionError(
                f"{name}: {actual.take(row_idx).to_pylist()} != {expected.take(row_idx).to_pylist()}"
            )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the result of running ``sql`` in DuckDB on the tables in ``data_dir``."""
    assert_same_table(df.toArrow(), connect(data_dir).sql(sql).to_arrow_table())


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as tuples, sorted with nulls first."""
    df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def create_df(spark: SparkSession, **columns: list) -> DataFrame:
    """Create a small DataFrame from lists of column values."""
    return spark.createDataFrame(pa.table(columns))
