"""Schema validation, schema alignment and column cleaning."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.errors import InputError
from wardline.functions.values import to_column, without_marker_sql


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Raise ``InputError`` if a required column is missing. ``table_name`` identifies ``df`` in the message."""
    actual_cols = set(df.columns)
    missing_cols = [name for name in required if name not in actual_cols]
    if missing_cols:
        raise InputError(
            f"{table_name} lacks the required columns {', '.join(missing_cols)}"
        )


def detect_schema_drift(
    df: DataFrame, expected_cols: Sequence[str]
) -> dict[str, list[str]]:
    """Return the missing and extra columns of ``df`` relative to ``expected_cols``."""
    actual_cols = df.columns
    return {
        "absent": [name for name in expected_cols if name not in actual_cols],
        "extra": [name for name in actual_cols if name not in expected_cols],
    }


def conform_to_schema(df: DataFrame, expected_cols: Sequence[str]) -> DataFrame:
    """Select exactly ``expected_cols``, in order, adding missing columns as null strings."""
    actual_cols = df.columns
    if actual_cols == list(expected_cols):
        return df
    return df.selectExpr(
        *[
            f"`{name}`" if name in actual_cols else f"CAST(NULL AS STRING) AS `{name}`"
            for name in expected_cols
        ]
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(dfs: Mapping[object, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, tagging each with its mapping key in a leading ``label_col`` column."""
    return union_by_name(
        df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def null_missing(df: DataFrame) -> DataFrame:
    """Replace missing-value markers in string columns and NaN in double columns with null."""
    cleaners = {"string": without_marker_sql, "double": "nanvl({}, NULL)".format}
    return df.selectExpr(
        *[
            f"{cleaners.get(dtype, str)(f'`{name}`')} AS `{name}`"
            for name, dtype in df.dtypes
        ]
    )


def stack(label_col: str, rows: Mapping[object, Mapping[str, Column | str]]) -> Column:
    """Build a generator expression that explodes each input row into one row per entry of ``rows``.

    Each entry's key goes into ``label_col`` and its value defines the other columns. Stacking
    lets several aggregations share one scan and one shuffle.
    """
    structs = [
        F.struct(
            F.lit(key).alias(label_col),
            *[to_column(value).alias(name) for name, value in values.items()],
        )
        for key, values in rows.items()
    ]
    return F.inline(F.array(*structs))


def text_array(values: Iterable[str]) -> Column:
    """Build a constant string array of column names."""
    return F.split(F.lit(",".join(values)), ",")
