"""Convert encounters between flat, record, long and nested layouts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.values import is_missing_marker_sql, without_marker_sql
from wardline.layout import (
    FAMILIES,
    FLAT_COLUMNS,
    HEADER_COLUMNS,
    PRINCIPAL_CODES,
    SLOT_ARRAYS,
    SlotFamily,
)

_EMPTY_SLOTS_SQL = "CAST(array() AS ARRAY<STRING>)"


def _trim_trailing_nulls_sql(array: str) -> str:
    """Return SQL that removes trailing nulls from an array."""
    last_filled = f"array_max(transform({array}, (value, place) -> IF(value IS NULL, 0, place + 1)))"
    return f"slice({array}, 1, coalesce({last_filled}, 0))"


def _slot_array_sql(slots: Sequence[str], is_filled: str) -> str:
    """Return SQL for an array of the slot expressions, truncated after the last one that satisfies ``is_filled``."""
    if not slots:
        return _EMPTY_SLOTS_SQL
    reversed_slots = reversed(list(enumerate(slots, start=1)))
    length_cases = " ".join(
        f"WHEN {slot} {is_filled} THEN {position}" for position, slot in reversed_slots
    )
    return f"slice(array({', '.join(slots)}), 1, CASE {length_cases} ELSE 0 END)"


def _clean_missing_markers_sql(array: str) -> str:
    """Return SQL that replaces missing-value markers in an array with null and trims trailing nulls.

    Markers are rare, so arrays without any are passed through unchanged.
    """
    cleaned = _trim_trailing_nulls_sql(
        f"transform({array}, slot -> {without_marker_sql('slot')})"
    )
    return f"IF(exists({array}, slot -> {is_missing_marker_sql('slot')}), {cleaned}, {array})"


def build_records(
    df: DataFrame,
    fields: Mapping[str, str],
    slots: Mapping[str, Sequence[str]],
    keep: Sequence[str] = (),
    is_filled: str = "IS NOT NULL",
) -> DataFrame:
    """Build records from one SQL expression per scalar field and slot, replacing missing-value markers with null.

    ``is_filled`` is a cheap predicate that the source's unused slots fail, so they skip the full marker check.
    """
    raw_records = df.selectExpr(
        *keep,
        *[f"{source} AS {name}" for name, source in fields.items()],
        *[
            f"{_slot_array_sql(slots.get(array, ()), is_filled)} AS {array}"
            for array in SLOT_ARRAYS
        ],
    )
    return raw_records.selectExpr(
        *keep,
        *[f"{without_marker_sql(name)} AS {name}" for name in fields],
        *[f"{_clean_missing_markers_sql(array)} AS {array}" for array in SLOT_ARRAYS],
    )


def to_records(flat_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert the 264 flat columns to records with their principal codes. The ``keep`` columns come first."""
    fields = {name: name for name in (*HEADER_COLUMNS, *PRINCIPAL_CODES)}
    return build_records(flat_df, fields, SLOT_ARRAYS, keep)


def record_digest() -> Column:
    """Return a 32-byte SHA-256 digest of the whole record, for use in record comparisons.

    The delimiters are bytes that never occur in UTF-8, so distinct records never serialize to the same string.
    """
    arrays = (f"array({', '.join(HEADER_COLUMNS)})", *SLOT_ARRAYS)
    serialized = ", ".join(
        f"array_join({array}, string(X'FF'), '')" for array in arrays
    )
    return F.expr(f"unhex(sha2(concat_ws(string(X'FE'), {serialized}), 256))")


def to_flat(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert records to the 264 flat columns. The ``keep`` columns come first."""
    slot_exprs = {
        name: f"get({array}, {index}) AS {name}"
        for array, names in SLOT_ARRAYS.items()
        for index, name in enumerate(names)
    }
    return records.selectExpr(
        *keep, *[slot_exprs.get(name, name) for name in FLAT_COLUMNS]
    )


def _padded_slots(family: SlotFamily) -> Column:
    schema = f"struct<code: string, `{family.detail_name}`: string>"
    slots = F.arrays_zip(family.codes, family.details).cast(f"array<{schema}>")
    padding = family.size - F.greatest(F.size(family.codes), F.size(family.details))
    return F.concat(
        slots, F.array_repeat(F.struct(F.lit(None), F.lit(None)).cast(schema), padding)
    ).alias(family.name)


def to_nested(
    records: DataFrame, before: Sequence[str] = (), after: Sequence[str] = ()
) -> DataFrame:
    """Convert records to header columns plus one array per family, with a (code, detail) struct for every slot."""
    return records.select(
        *before, *HEADER_COLUMNS, *map(_padded_slots, FAMILIES), *after
    )


def unpivot_slots(
    records: DataFrame, family: SlotFamily, keep: Sequence[Column | str]
) -> DataFrame:
    """Explode records into one row of ``seq`` (zero-based), ``code`` and ``detail`` per slot with a non-null code.

    Does not shuffle. Expressions in ``keep`` are evaluated once per record, not once per slot.
    """
    projected = records.select(*keep, family.codes, family.details)
    keep_names = projected.columns[:-2]
    slots = projected.select(
        *keep_names,
        family.details,
        F.posexplode_outer(family.codes).alias("seq", "code"),
    )
    return slots.filter(F.col("code").isNotNull()).select(
        *keep_names, "seq", "code", F.get(family.details, "seq").alias("detail")
    )


def pivot_slots(
    slots: Column | str, families: Sequence[SlotFamily]
) -> dict[str, Column]:
    """Build each family's slot arrays from an encounter's collected slots, leaving gaps as null.

    ``slots`` is an array of ``family``, ``seq`` (zero-based), ``code`` and ``detail`` structs. It must have
    at most one entry per slot, with each family's entries sorted by ``seq``.
    """

    def build_slot_array(family: SlotFamily, field: str) -> Column:
        filled = F.filter(
            slots,
            lambda slot: (slot["family"] == family.label) & slot[field].isNotNull(),
        )
        # Inserting past the end of an array pads it with nulls.
        return F.aggregate(
            filled,
            F.expr(_EMPTY_SLOTS_SQL),
            lambda acc, slot: F.array_insert(acc, slot["seq"] + 1, slot[field]),
        )

    return {
        array: build_slot_array(family, field)
        for family in families
        for array, field in ((family.codes, "code"), (family.details, "detail"))
    }


def with_empty_slots(df: DataFrame) -> DataFrame:
    """Default missing or null slot array columns to empty arrays."""
    existing_columns = df.columns
    return df.withColumns(
        {
            array: F.expr(
                f"coalesce({array}, {_EMPTY_SLOTS_SQL})"
                if array in existing_columns
                else _EMPTY_SLOTS_SQL
            )
            for array in SLOT_ARRAYS
        }
    )
