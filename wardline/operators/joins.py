"""Null-safe equi-joins.

A side is broadcast only after its size has been measured, by Spark or by ``broadcast_if_small``.
Otherwise it is shuffled, and Spark splits skewed partitions or ``salted_join`` salts the hot keys.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.recodes import map_values

HOT_KEY_ROWS = 2_000
MAX_HOT_KEYS = 1_000
MAX_BROADCAST_BYTES = 16 * 2**20


def _estimated_size_bytes() -> Column:
    return F.expr("coalesce(sum(octet_length(to_json(struct(*)))), 0)")


def _is_broadcastable(df: DataFrame) -> bool:
    return df.agg(_estimated_size_bytes()).first()[0] <= MAX_BROADCAST_BYTES


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Measure a lookup table and add a broadcast hint if it is small; otherwise return it unchanged.

    This avoids shuffling the other side on a low-cardinality key even when Spark cannot estimate the table's size.
    """
    return F.broadcast(lookup_df) if _is_broadcastable(lookup_df) else lookup_df


def never_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint, for joins where both sides grow with the data.

    Spark estimates that seven of 264 mostly empty columns hold 7/264 of the bytes, and on that
    estimate would broadcast millions of encounters.
    """
    return df.hint("merge")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: str
) -> DataFrame:
    """Build a DataFrame with the given columns from driver-side rows, with a broadcast hint only if it is small."""
    rows_json = json.dumps([dict(zip(column_types, row)) for row in rows])
    schema = f"array<struct<{', '.join(f'`{name}`: {data_type}' for name, data_type in column_types.items())}>>"
    df = spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), schema))
    )
    return (
        F.broadcast(df)
        if len(rows_json) <= MAX_BROADCAST_BYTES
        else never_broadcast(df)
    )


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping only the left side's join keys."""
    right_aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), conditions, how
    ).drop(*right_aliases.values())


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str] | None = None,
    marker: str | None = None,
) -> DataFrame:
    """Left-join a lookup table. Duplicate lookup keys duplicate the matching rows.

    ``on`` defaults to all shared columns. ``marker`` names a boolean column that flags matched
    rows, for auditing.
    """
    if on is None:
        on = [name for name in df.columns if name in lookup_df.columns]
    if not on:
        raise ValueError("a lookup needs at least one key column")
    if marker is None:
        return null_safe_join(df, lookup_df, on, "left")
    joined_df = null_safe_join(
        df, lookup_df.withColumn(marker, F.lit(True)), on, "left"
    )
    return joined_df.withColumn(marker, F.col(marker).isNotNull())


def matched_rows(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose join key is in ``other`` (semi join). Triggers a Spark job over those keys.

    The min/max key range is pushed down to the scan of ``df`` to skip files and row groups outside it.
    The remaining rows are shuffled only if the key set is too large to broadcast.
    """
    keys_df = other.select(*on)
    size, *ranges = keys_df.agg(
        _estimated_size_bytes(), *[F.struct(F.min(key), F.max(key)) for key in on]
    ).first()
    in_range = reduce(
        and_,
        [
            F.isnull(key) | F.col(key).between(*bounds)
            for key, bounds in zip(on, ranges)
        ],
    )
    keys_df = F.broadcast(keys_df) if size <= MAX_BROADCAST_BYTES else keys_df
    return null_safe_join(
        never_broadcast(df.filter(in_range)), keys_df, on, "left_semi"
    )


def unmatched_rows(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose join key is not in ``other`` (anti join)."""
    return null_safe_join(df, never_broadcast(other.select(*on)), on, "left_anti")


def _key_as_json(keys: Sequence[str]) -> Column:
    return F.to_json(F.struct(*keys))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[str, int]:
    """Map each JSON-encoded key with too many rows for one task to its salt bucket count. Triggers a Spark job.

    The target bucket size is ``HOT_KEY_ROWS`` rows, or more in a large table, so the total bucket count stays near
    ``salt_count``. At most ``MAX_HOT_KEYS`` keys are collected; any other key holds under 0.1% of the rows.
    """
    counts_df = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    rows_per_bucket = F.greatest(
        counts_df.agg(F.sum("_rows") / salt_count(df)).scalar(), F.lit(HOT_KEY_ROWS)
    )
    buckets_df = counts_df.select(
        _key_as_json(keys),
        (F.floor(F.col("_rows") / rows_per_bucket) + 1).alias("parts"),
    )
    return dict(
        buckets_df.filter("parts > 1").orderBy(F.desc("parts")).take(MAX_HOT_KEYS)
    )


def salt_count(df: DataFrame) -> int:
    """Return the salt bucket count for a key that holds all rows: enough to reach every shuffle partition."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _salt_count_for_key(keys: Sequence[str], hot: Mapping[str, int]) -> Column:
    # Spark uses a hash set for isin but a linear scan for map lookups, so only look up rows with hot keys.
    return F.when(
        _key_as_json(keys).isin(*hot), map_values(_key_as_json(keys), hot)
    ).otherwise(1)


def _salt(
    skewed_df: DataFrame, other_df: DataFrame, parts: Column
) -> tuple[DataFrame, DataFrame]:
    """Assign each row of ``skewed_df`` to one of ``parts`` salt buckets, and replicate ``other_df`` to all of them.

    The salt is a hash of the row's values and input partition ID, so it is deterministic and independent of row order.
    Duplicate rows in different partitions are spread too, and a retried task assigns each row the same salt.
    """
    salt = F.pmod(F.hash(F.spark_partition_id(), *skewed_df.columns), parts)
    return skewed_df.withColumn("_salt", salt), other_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), parts - 1))
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    hot: Mapping[str, int] | None = None,
) -> DataFrame:
    """Join ``rows`` to a table that grows with the data, salting the hot keys of ``rows`` to reduce skew.

    ``how`` is ``left`` or ``inner``. ``hot`` accepts the result of ``find_hot_keys`` on a table that is
    cheaper to scan than ``rows`` and has the same hot keys; it only affects performance.
    """
    hot = find_hot_keys(rows, on) if hot is None else hot
    rows = never_broadcast(rows)
    if not hot:
        return null_safe_join(rows, lookup_df, on, how)
    rows, lookup_df = _salt(rows, lookup_df, _salt_count_for_key(on, hot))
    return null_safe_join(rows, lookup_df, [*on, "_salt"], how).drop("_salt")


def measured_join(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join a usually small table: broadcast it if its measured size allows, otherwise use a salted join."""
    return (
        lookup_join(rows, F.broadcast(other), on)
        if _is_broadcastable(other)
        else salted_join(rows, other, on)
    )


def fill_gaps(
    scaffold: DataFrame,
    facts: DataFrame,
    on: Sequence[str],
    defaults: Mapping[str, object],
    marker: str,
    hot: Mapping[str, int] | None = None,
) -> DataFrame:
    """Left-join ``facts`` to ``scaffold`` and fill unmatched rows with ``defaults``, preserving nulls in matched rows.

    ``hot`` accepts a precomputed ``find_hot_keys`` result for ``facts``.
    """
    hot = find_hot_keys(facts, on) if hot is None else hot
    facts = never_broadcast(facts)
    if hot:
        is_hot = _key_as_json(on).isin(*hot)
        facts, scaffold = _salt(facts, scaffold, _salt_count_for_key(on, hot))
        # Hot keys are known to have fact rows, so their unmatched salted replicas are not gaps and must be dropped.
        joined_df = lookup_join(scaffold, facts, [*on, "_salt"], marker).filter(
            F.col(marker) | ~is_hot
        )
    else:
        joined_df = lookup_join(scaffold, facts, on, marker)
    fill_exprs = {
        name: F.when(F.col(marker), F.col(name)).otherwise(value)
        for name, value in defaults.items()
    }
    return joined_df.withColumns(fill_exprs).drop("_salt")
