"""Maintain a merge-on-read table of current encounters through incremental upserts.

Each load writes only changed encounters and looks up its keys in a narrow version index instead of
scanning the stored records. The merge is idempotent and order-independent, so late, duplicate and
restarted loads all produce the same table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.layout import ENCOUNTER_KEY, RECORD_COLUMNS, VERSION_ORDER
from wardline.operators.columns import require_columns, union_by_name
from wardline.operators.dedupe import keep_last
from wardline.operators.joins import matched_rows, never_broadcast, unmatched_rows
from wardline.plans.analytics.corrections import version_history
from wardline.plans.encounters import has_key
from wardline.sources.keyed import KeyedTable
from wardline.sources.releases import Release, open_release
from wardline.workspace import run_concurrently

_VERSION_COLUMNS = (*VERSION_ORDER, "first_batch_no")


def _merge_versions(versions: DataFrame) -> DataFrame:
    return keep_last(
        versions, ENCOUNTER_KEY, VERSION_ORDER, first_batch_no=F.min("first_batch_no")
    )


_VERSIONS_TABLE = KeyedTable("versions", ENCOUNTER_KEY, _merge_versions)


def _changes(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming encounters that are new, have a newer version or have an earlier ``first_batch_no``."""
    current_versions = _merge_versions(existing).select(
        *ENCOUNTER_KEY, F.struct(*_VERSION_COLUMNS).alias("known")
    )
    change_type = (
        F.when(F.isnull("known"), "inserted")
        .when(
            F.struct(*VERSION_ORDER) > F.struct("known.batch_no", "known.line_id"),
            "replaced",
        )
        .when(F.col("first_batch_no") < F.col("known.first_batch_no"), "backdated")
    )
    joined = incoming.join(
        never_broadcast(current_versions), list(ENCOUNTER_KEY), "left"
    ).withColumn("change", change_type)
    return joined.filter(F.isnotnull("change")).drop("known")


def upsert_extracts(extracts: DataFrame, store: str) -> Release:
    """Upsert one or more extracts into the store as a single load.

    Rows with an incomplete key are written to ``quarantine``. The ``loads`` table gets one row per extract
    with its counts of inserted and replaced encounters.
    """
    require_columns(extracts, [*VERSION_ORDER, *RECORD_COLUMNS], "the load")
    draft = open_release(extracts.sparkSession, store).draft()
    records = extracts.select(*VERSION_ORDER, *RECORD_COLUMNS)
    incoming = _merge_versions(
        records.filter(has_key()).withColumn("first_batch_no", F.col("batch_no"))
    )
    changes = incoming.withColumn("change", F.lit("inserted"))
    invalid_rows = records.filter(~has_key())
    if draft.number > 1:
        if _VERSIONS_TABLE.name not in draft.tables:
            _VERSIONS_TABLE.append(
                draft,
                draft.read("encounters").select(*ENCOUNTER_KEY, *_VERSION_COLUMNS),
            )
        changes = _changes(
            incoming, _VERSIONS_TABLE.fetch(draft, records.filter(has_key()))
        )
        invalid_rows = unmatched_rows(
            invalid_rows,
            matched_rows(draft.read("quarantine"), invalid_rows, VERSION_ORDER),
            VERSION_ORDER,
        )
    written_changes, _ = run_concurrently(
        draft.spark,
        partial(draft.append, "encounters", changes, compact=_merge_versions),
        partial(draft.append, "quarantine", invalid_rows),
    )
    key_flags = records.select("batch_no", has_key().alias("has_key"))
    outcomes = union_by_name([key_flags, written_changes.select("batch_no", "change")])
    load_stats = outcomes.groupBy(F.lit(draft.number).alias("load_no"), "batch_no").agg(
        F.count("has_key").alias("rows"),
        F.count_if(~F.col("has_key")).alias("without_key"),
        *[
            F.count_if(F.col("change") == change_type).alias(change_type)
            for change_type in ("inserted", "replaced")
        ],
    )
    versions = written_changes.select(*ENCOUNTER_KEY, *_VERSION_COLUMNS)
    run_concurrently(
        draft.spark,
        partial(draft.append, "loads", load_stats),
        partial(_VERSIONS_TABLE.append, draft, versions),
    )
    return draft.publish()


def read_store(release: Release) -> DataFrame:
    """Return the latest record for each encounter with its ``batch_no``, ``line_id`` and ``first_batch_no``."""
    return _merge_versions(release.read("encounters").drop("change"))


def write_history(extracts: DataFrame, output: str) -> Release:
    """Publish a ``history`` table with every version of each encounter; the store keeps only the latest."""
    draft = open_release(extracts.sparkSession, output).draft()
    draft.write("history", version_history(extracts))
    return draft.publish()
