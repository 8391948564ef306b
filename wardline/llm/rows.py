"""Helpers for identifying, sampling and enriching corpus rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IDENTITY_COLUMNS = ("doc_id", "version")


def identity_columns() -> list[Column]:
    """Return the composite document key: the id plus a text hash, since ids may be null or reused."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.hash(text()).alias("version"),
    ]


def text() -> Column:
    return F.col("text").cast("string").alias("text")


def first_by_identity(*extra_cols: str) -> Column:
    """Aggregate to a struct of the smallest document key (null ids last) and that row's ``extra_cols``."""
    return F.min(
        F.struct(F.isnull("doc_id").alias("no_id"), *IDENTITY_COLUMNS, *extra_cols)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns with the same names."""
    temp_name = unique_column_name(df, "fields")
    df = df.withColumn(temp_name, struct_col)
    return df.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def enrich_documents(
    docs: DataFrame, lookup_df: DataFrame, build_fields: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``lookup_df`` and add the columns ``build_fields`` derives from its row (null if unmatched)."""
    temp_name = unique_column_name(docs, "facts")
    lookup_row = F.col(temp_name)
    doc_id, version = identity_columns()
    packed_df = lookup_df.select(F.struct("*").alias(temp_name)).hint("shuffle_hash")
    joined_df = docs.join(
        packed_df,
        doc_id.eqNullSafe(lookup_row.doc_id) & (version == lookup_row.version),
        "left",
    )
    return with_struct_fields(joined_df, build_fields(lookup_row)).drop(temp_name)


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample one row for each of the ``max_rows`` lowest hashes of ``keys``, storing the hash in ``draw``."""
    hashed_df = df.withColumn("draw", F.xxhash64(*keys))
    lowest_hashes = hashed_df.select("draw").distinct().orderBy("draw").limit(max_rows)
    cutoff = lowest_hashes.agg(F.max("draw")).first()[0]
    return hashed_df.filter(F.col("draw") <= F.lit(cutoff)).dropDuplicates(["draw"])


def labelled_sample(docs: DataFrame, labels: DataFrame, max_ids: int) -> DataFrame:
    """Join documents to the labels of at most ``max_ids`` ids, broadcast to avoid shuffling the corpus."""
    return docs.join(
        F.broadcast(bounded_sample(labels.dropna(), max_ids, "doc_id").drop("draw")),
        "doc_id",
    )
