"""Recoding expressions, which differ in how they handle unmapped values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions.values import to_column


def map_values(value: Column | str, mapping: Mapping[str, object]) -> Column:
    """Map values by exact match, returning null for unmapped values."""
    if not mapping:
        return F.lit(None)
    literals = [F.lit(item) for pair in mapping.items() for item in pair]
    return F.try_element_at(F.create_map(*literals), to_column(value))


def recode_values(value: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace values by exact match, leaving unmapped values unchanged."""
    return F.coalesce(map_values(value, mapping), value)


def replace_substrings(value: Column | str, replacements: Mapping[str, str]) -> Column:
    """Apply case-sensitive substring replacements in the order given."""
    result = to_column(value)
    for old, new in replacements.items():
        result = F.replace(result, F.lit(old), F.lit(new))
    return result
