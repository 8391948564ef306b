"""Encounter version history, field-level corrections and submission lag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.values import parse_date
from wardline.layout import ENCOUNTER_KEY, HEADER_COLUMNS, SLOT_ARRAYS, VERSION_ORDER
from wardline.operators.columns import stack, text_array
from wardline.operators.ordering import BlockedOrder, equal_frequency_blocks
from wardline.operators.quantiles import with_cumulative_counts, quantile
from wardline.operators.records import record_digest
from wardline.plans.encounters import has_key

VERSION_COLUMNS = ("disdate", "totalclm", "status", "paycode1")


def _submission_order(extracts: DataFrame) -> BlockedOrder:
    """Return the ordering of each encounter's rows from earliest to latest submission."""
    block = F.struct(
        "batch_no", equal_frequency_blocks(extracts, "line_id").alias("lines")
    )
    return BlockedOrder(ENCOUNTER_KEY, VERSION_ORDER, block)


def version_history(extracts: DataFrame) -> DataFrame:
    """Return one row per encounter version, where a version is a run of consecutive rows with identical content."""
    rows = extracts.filter(has_key()).select(
        *ENCOUNTER_KEY,
        *VERSION_ORDER,
        *VERSION_COLUMNS,
        record_digest().alias("content"),
    )
    numbered = _submission_order(extracts).number_runs(rows, "content", "run")
    # Also emit each row under the previous version, so the aggregation can find the batch that superseded it.
    versions = stack(
        "own", {True: {"version_no": "run"}, False: {"version_no": F.col("run") - 1}}
    )
    is_own_version = F.col("own")
    batch_no = F.col("batch_no")
    history = (
        numbered.select("*", versions)
        .filter("version_no > 0")
        .groupBy(*ENCOUNTER_KEY, "version_no")
        .agg(
            F.min(F.struct(*VERSION_ORDER, *VERSION_COLUMNS)).alias("first"),
            F.max(F.when(is_own_version, batch_no)).alias("last_batch_no"),
            F.count_if(is_own_version).alias("copies"),
            F.min(F.when(~is_own_version, batch_no)).alias("superseded_batch_no"),
        )
    )
    return history.selectExpr(
        *ENCOUNTER_KEY,
        "int(version_no) AS version_no",
        "first.line_id AS first_line_id",
        "first.batch_no AS first_batch_no",
        "last_batch_no",
        "copies",
        "superseded_batch_no",
        "superseded_batch_no IS NULL AS is_current",
        *[f"first.{name} AS {name}" for name in VERSION_COLUMNS],
    )


def _changed_cells(array: str, names: Sequence[str]) -> Column:
    def classify_change(before: Column, after: Column) -> Column:
        change = (
            F.when(before.isNull(), "filled")
            .when(after.isNull(), "cleared")
            .otherwise("altered")
        )
        return F.when(~before.eqNullSafe(after), change)

    def attach_column_name(change: Column, index: Column) -> Column:
        cell = F.struct(
            text_array(names)[index].alias("column_name"), change.alias("change")
        )
        return F.when(change.isNotNull(), cell)

    return F.transform(
        F.zip_with(f"previous.{array}", f"content.{array}", classify_change),
        attach_column_name,
    )


def field_corrections(extracts: DataFrame) -> DataFrame:
    """Count values filled, cleared or altered since the encounter's previous submission, per extract and column."""
    header = [name for name in HEADER_COLUMNS if name not in ENCOUNTER_KEY]
    content = F.struct(F.array(*header).alias("header"), *SLOT_ARRAYS).alias("content")
    rows = extracts.filter(has_key()).select(*ENCOUNTER_KEY, *VERSION_ORDER, content)
    corrected = (
        _submission_order(extracts)
        .with_previous(rows, "content", "previous")
        .filter("previous != content")
    )
    cells = F.concat(
        *[
            _changed_cells(array, names)
            for array, names in {"header": header, **SLOT_ARRAYS}.items()
        ]
    )
    changes = corrected.select("batch_no", "provnum", F.inline(F.array_compact(cells)))
    return changes.groupBy("batch_no", "column_name").agg(
        *[
            F.count_if(F.col("change") == kind).alias(kind)
            for kind in ("filled", "cleared", "altered")
        ],
        F.count_distinct("provnum").alias("providers"),
    )


def late_submissions(extracts: DataFrame, allowed_days: int = 60) -> DataFrame:
    """Summarize each provider's lag in days from discharge to first receipt.

    Encounters in the oldest extract are excluded because that extract is a historical backfill.
    """
    lag = F.datediff(F.col("received_at").cast("date"), parse_date("disdate")).alias(
        "lag"
    )
    arrivals = (
        extracts.filter(has_key())
        .groupBy(*ENCOUNTER_KEY)
        .agg(
            F.min(F.struct("received_at", "line_id", lag))["lag"].alias("lag"),
            F.min("batch_no").alias("first_batch_no"),
        )
    )
    after_backfill = F.col("first_batch_no") > extracts.agg(F.min("batch_no")).scalar()
    lags = (
        arrivals.filter(after_backfill & F.isnotnull("lag"))
        .groupBy("provnum", "lag")
        .agg(F.count("*").alias("cases"))
    )
    lag, cases = F.col("lag"), F.col("cases")
    return (
        with_cumulative_counts(lags, ["provnum"], "lag", "cases")
        .groupBy("provnum")
        .agg(
            F.sum(cases).alias("encounters"),
            F.sum(F.when(lag > allowed_days, cases).otherwise(0)).alias(
                "late_encounters"
            ),
            (F.sum(lag * cases) / F.sum(cases)).alias("mean_lag_days"),
            quantile(lag, "cases", 0.5).alias("median_lag_days"),
            F.max(lag).alias("max_lag_days"),
        )
    )
