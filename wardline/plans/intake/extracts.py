"""Merge overlapping extracts and compute reconciliation metrics to validate the merge."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.values import flag, parse_date
from wardline.layout import (
    ENCOUNTER_KEY,
    FLAT_COLUMNS,
    HEADER_COLUMNS,
    RECORD_COLUMNS,
    VERSION_ORDER,
)
from wardline.operators.columns import conform_to_schema, union_by_name, union_labelled
from wardline.operators.dedupe import keep_last
from wardline.operators.joins import lookup_join, never_broadcast, null_safe_join
from wardline.operators.ordering import number_rows, cumulative_frame, top_n_per_key
from wardline.operators.profiling import describe_dates
from wardline.operators.records import to_records
from wardline.plans.encounters import current_encounters, has_key


def merge_extracts(extracts: DataFrame, keys: Sequence[str] = ("pcn",)) -> DataFrame:
    """Return the latest record for each key, ranked by extract and then by line.

    Uses one shuffle regardless of the number of extracts. With the default key, records from different
    providers that share an encounter number are treated as duplicates; ``pcn_collisions`` reports them.
    """
    records = extracts.select(*VERSION_ORDER, *RECORD_COLUMNS)
    return keep_last(records, keys, VERSION_ORDER).select(*RECORD_COLUMNS)


def combine_deliveries(
    deliveries: Mapping[int, DataFrame], keep: Sequence[str] = ()
) -> DataFrame:
    """Union flat deliveries with differing column sets and order into records labelled by ``delivery``."""
    conformed = {
        delivery_no: conform_to_schema(df, [*keep, *FLAT_COLUMNS])
        for delivery_no, df in deliveries.items()
    }
    return to_records(union_labelled(conformed, "delivery"), [*keep, "delivery"])


def count_extract_rows(
    extracts: DataFrame, keys: Sequence[str] = ("pcn",)
) -> DataFrame:
    """Count ``rows``, ``new_keys`` and rows ``kept`` by a merge, per extract and ``discharged`` date.

    Keys are pre-aggregated to one row per extract and date, which bounds the window partition size for hot keys.
    """
    key_counts = extracts.groupBy(
        *keys, "batch_no", parse_date("disdate").alias("discharged")
    ).agg(F.count("*").alias("rows"), F.max("line_id").alias("line_id"))
    version_window = Window.partitionBy(*keys).orderBy(*VERSION_ORDER)
    is_new = F.isnotnull("batch_no") & F.lag("batch_no").over(version_window).isNull()
    is_last = F.lead("rows").over(version_window).isNull()
    return (
        key_counts.withColumns({"is_new": is_new, "is_last": is_last})
        .groupBy("batch_no", "discharged")
        .agg(
            F.sum("rows").alias("rows"),
            F.count_if("is_new").alias("new_keys"),
            F.count_if("is_last").alias("kept"),
        )
    )


def append_reconciliation(
    extracts: DataFrame,
    keys: Sequence[str] = ("pcn",),
    tallies: DataFrame | None = None,
) -> DataFrame:
    """Check that final rows = previous rows + new rows - duplicates for each extract after the base.

    Counts are derived from the first extract in which each key occurs, without replaying the appends.
    Pass precomputed ``count_extract_rows`` output as ``tallies`` to avoid scanning the extracts.
    """
    if tallies is None:
        key_counts = extracts.groupBy(*keys, "batch_no").agg(F.count("*").alias("rows"))
        is_new = F.col("batch_no") == F.min("batch_no").over(Window.partitionBy(*keys))
        tallies = key_counts.withColumn("new_keys", flag(is_new))
    batches = tallies.groupBy("batch_no").agg(
        F.sum("rows").alias("new_rows"),
        F.sum("new_keys").alias("new_keys"),
        F.sum(F.col("rows") - F.col("new_keys")).alias("repeats"),
    )
    window = Window.orderBy("batch_no")
    batches = batches.withColumns(
        {
            "turn": F.row_number().over(window),
            "final_rows": F.sum("new_keys").over(cumulative_frame(window)),
        }
    )
    # The base extract is loaded as is, so its duplicates are attributed to the first append.
    is_first_append = F.col("turn") == 2
    previous = F.when(is_first_append, F.lag("new_rows").over(window)).otherwise(
        F.lag("final_rows").over(window)
    )
    duplicates = F.col("repeats") + F.when(
        is_first_append, F.lag("repeats").over(window)
    ).otherwise(0)
    appends = batches.withColumns(
        {"previous_rows": previous, "duplicates": duplicates}
    ).filter("turn > 1")
    passed = F.expr("final_rows = previous_rows + new_rows - duplicates").alias(
        "passed"
    )
    return appends.select(
        "batch_no",
        "previous_rows",
        "new_rows",
        "duplicates",
        "new_keys",
        "final_rows",
        passed,
    )


def discharge_date_profile(
    extracts: DataFrame,
    keys: Sequence[str] = ("pcn",),
    tallies: DataFrame | None = None,
) -> DataFrame:
    """Profile the discharge date distribution of each extract and of the merged file (null ``batch_no``).

    Pass precomputed ``count_extract_rows`` output as ``tallies`` to avoid scanning the extracts.
    """
    if tallies is not None:
        daily_counts = tallies.selectExpr(
            "discharged", "stack(2, batch_no, rows, NULL, kept) AS (batch_no, rows)"
        )
        return describe_dates(
            daily_counts.filter("rows > 0"),
            F.col("discharged"),
            ["batch_no"],
            weight="rows",
        )
    parsed = extracts.select(
        *keys, *VERSION_ORDER, parse_date("disdate").alias("discharged")
    )
    merged = keep_last(parsed, keys, VERSION_ORDER).select("discharged")
    discharge_dates = union_by_name([parsed.select("batch_no", "discharged"), merged])
    return describe_dates(discharge_dates, F.col("discharged"), ["batch_no"])


def pcn_collisions(extracts: DataFrame) -> DataFrame:
    """Find encounter numbers shared by multiple providers and flag the record kept by a merge on ``pcn`` alone."""
    provider_stats = (
        extracts.filter(has_key())
        .groupBy("pcn", "provnum")
        .agg(
            F.count("*").alias("row_count"),
            F.max(F.struct(*VERSION_ORDER)).alias("newest"),
        )
    )
    pcn_stats = provider_stats.groupBy("pcn").agg(
        F.count("*").alias("providers"), F.max("newest").alias("winner")
    )
    return null_safe_join(
        never_broadcast(provider_stats), pcn_stats.filter("providers > 1"), ["pcn"]
    ).select(
        "pcn",
        "provnum",
        "providers",
        "row_count",
        "newest.*",
        F.expr("newest = winner").alias("survives"),
    )


def padded_keys(extracts: DataFrame) -> DataFrame:
    """Find encounters with space-padded keys, which a correction under the trimmed key would not replace.

    Returns every variant of an affected key, counted in ``spellings``. ``is_newest`` marks the variant
    that deduplicating on the trimmed key would keep.
    """
    trimmed = {f"trimmed_{name}": F.trim(name) for name in ENCOUNTER_KEY}
    encounters = current_encounters(extracts).withColumns(trimmed)
    version = F.struct(*VERSION_ORDER)
    key_stats = encounters.groupBy(*trimmed).agg(
        F.count("*").alias("spellings"),
        F.max(version).alias("newest"),
        F.bool_or(F.struct(*ENCOUNTER_KEY) != F.struct(*trimmed)).alias("padded"),
    )
    return (
        never_broadcast(encounters)
        .join(key_stats.filter("padded"), list(trimmed))
        .select(
            *ENCOUNTER_KEY,
            *trimmed,
            "spellings",
            *VERSION_ORDER,
            (version == F.col("newest")).alias("is_newest"),
        )
    )


def sort_positions(extracts: DataFrame) -> DataFrame:
    """Return each encounter's position in lexicographic and in chronological order of discharge date.

    Encounters with the same valid date are contiguous in both orders, so one sort and a per-date offset
    are enough. Only encounters without a valid date are numbered a second time.
    """
    encounters = current_encounters(extracts, "disdate").select(
        *ENCOUNTER_KEY, "disdate"
    )
    text_ranked = number_rows(
        encounters, [], [F.asc_nulls_last("disdate"), *ENCOUNTER_KEY], "text_position"
    )
    text_ranked = text_ranked.withColumn("day", parse_date("disdate"))
    daily_stats = text_ranked.groupBy("day").agg(
        F.count("*").alias("size"), F.min("text_position").alias("text_start")
    )
    offset = F.sum("size").over(
        cumulative_frame(Window.orderBy(F.asc_nulls_last("day")))
    ) - F.col("size")
    daily_stats = daily_stats.withColumn("earlier", offset)
    undated = number_rows(text_ranked.filter("day IS NULL"), [], ENCOUNTER_KEY, "place")
    joined = lookup_join(
        union_by_name([text_ranked.filter("day IS NOT NULL"), undated]),
        daily_stats,
        ["day"],
    )
    date_position = F.expr("earlier + coalesce(place, text_position - text_start + 1)")
    return joined.select(
        *ENCOUNTER_KEY, "disdate", "text_position", date_position.alias("date_position")
    )


def delivery_preview(extracts: DataFrame, rows: int = 5) -> DataFrame:
    """Return the first ``rows`` records per extract and provider. Patient rows are never logged."""
    group_keys = ["batch_no", "provnum"]
    headers = extracts.select(*VERSION_ORDER, *HEADER_COLUMNS)
    counts = headers.groupBy(*group_keys).agg(F.count("*").alias("delivery_rows"))
    preview = top_n_per_key(headers, group_keys, ["line_id"], rows, "row_no")
    return lookup_join(preview, counts, group_keys).select(
        "batch_no", "row_no", "delivery_rows", "line_id", *HEADER_COLUMNS
    )
