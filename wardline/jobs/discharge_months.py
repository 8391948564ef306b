"""Incrementally refresh a month-partitioned discharge table, overwriting only the affected partitions.

A narrow index table maps each encounter to its month, so unaffected partitions are never scanned.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.values import or_default
from wardline.layout import ENCOUNTER_KEY, VERSION_ORDER
from wardline.operators.columns import union_labelled
from wardline.operators.dedupe import keep_last
from wardline.plans.encounters import has_key
from wardline.plans.review.tables import discharge_facts
from wardline.sources.keyed import KeyedTable
from wardline.sources.releases import Draft, Release, open_release
from wardline.workspace import run_concurrently, stage

TABLE = "discharges"
UNDATED_PARTITION = "undated"

_PARTITION_INDEX_COLUMNS = (*ENCOUNTER_KEY, *VERSION_ORDER, "disdate")
_keep_latest_version = partial(keep_last, keys=ENCOUNTER_KEY, order_by=VERSION_ORDER)
_PARTITION_INDEX = KeyedTable("places", ENCOUNTER_KEY, _keep_latest_version)


def _month_partition() -> Column:
    return or_default(
        F.substring(F.col("disdate").cast("string"), 1, 7), UNDATED_PARTITION
    ).alias("month")


def _collect_months(discharges: DataFrame) -> list[str]:
    """Return the sorted distinct months. Safe to collect because valid dates span only about 7,000 months."""
    return sorted(
        row.month for row in discharges.select(_month_partition()).distinct().collect()
    )


def _rewrite_affected_months(draft: Draft, incoming: DataFrame) -> list[str]:
    """Overwrite the old and new partitions of the incoming encounters and return the affected months."""
    incoming = stage(incoming, "incoming-discharges")
    incoming_index = incoming.select(*_PARTITION_INDEX_COLUMNS)
    existing_index = _keep_latest_version(_PARTITION_INDEX.fetch(draft, incoming_index))
    affected_months = _collect_months(
        existing_index.union(_keep_latest_version(existing_index.union(incoming_index)))
    )
    merged = _keep_latest_version(
        draft.read(TABLE, partitions=affected_months).unionByName(incoming)
    )
    run_concurrently(
        draft.spark,
        partial(
            draft.replace_partitions,
            TABLE,
            merged.select("*", _month_partition()),
            "month",
            affected_months,
        ),
        partial(_PARTITION_INDEX.append, draft, incoming_index),
    )
    return affected_months


def refresh_months(extracts: DataFrame, output: str) -> Release:
    """Upsert extracts into the discharge table. Unaffected partitions keep their files; emptied ones are dropped."""
    draft = open_release(extracts.sparkSession, output).draft()
    incoming = _keep_latest_version(
        discharge_facts(extracts.filter(has_key()), keep=VERSION_ORDER)
    )
    is_initial_load = TABLE not in draft.tables
    if is_initial_load:
        draft.replace_partitions(
            TABLE, incoming.select("*", _month_partition()), "month", []
        )
    if _PARTITION_INDEX.name not in draft.tables:
        _PARTITION_INDEX.append(
            draft, draft.read(TABLE).select(*_PARTITION_INDEX_COLUMNS)
        )
    draft.report(
        touched_months=(
            sorted(draft.partitions(TABLE))
            if is_initial_load
            else _rewrite_affected_months(draft, incoming)
        )
    )
    return draft.publish()


def compare_months(before: Release, after: Release) -> DataFrame:
    """Return each month's row counts before and after a refresh, its updated charges and whether it was rewritten."""
    combined = union_labelled(
        {False: before.read(TABLE), True: after.read(TABLE)}, "is_after"
    )
    is_after = F.col("is_after")
    return combined.groupBy(F.trunc("disdate", "month").alias("month_start")).agg(
        F.count_if(~is_after).alias("rows_before"),
        F.count_if(is_after).alias("rows_after"),
        F.sum(F.when(is_after, F.col("totalclm"))).alias("charges_after"),
        F.bool_or(_month_partition().isin(after.figures["touched_months"])).alias(
            "touched"
        ),
    )
