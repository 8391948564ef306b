"""Two deduplicated views of overlapping extracts, shared by most plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.layout import ENCOUNTER_KEY, VERSION_ORDER
from wardline.operators.dedupe import drop_full_duplicates, keep_last
from wardline.operators.records import record_digest


def has_key() -> Column:
    """Return whether the provider number and encounter number are both non-null."""
    return F.col("provnum").isNotNull() & F.col("pcn").isNotNull()


def distinct_records(extracts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``columns`` for each distinct record, keeping every corrected version of an encounter."""
    return drop_full_duplicates(extracts, record_digest(), columns)


def current_encounters(extracts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the key, ``batch_no``, ``line_id`` and ``columns`` of the latest row for each encounter.

    ``columns`` are computed first, so the shuffle carries parsed values rather than slot arrays.
    """
    keyed_rows = extracts.filter(has_key()).select(
        *ENCOUNTER_KEY, *VERSION_ORDER, *columns
    )
    return keep_last(keyed_rows, ENCOUNTER_KEY, VERSION_ORDER)
