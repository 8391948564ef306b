"""Derived columns for a hospital stay."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions.values import to_column, or_default, parse_date
from wardline.layout import STATUS_DIED

DAYS_PER_YEAR = 365.25


def length_of_stay(
    admission_date: Column | str, discharge_date: Column | str
) -> Column:
    """Return the length of stay in days. A same-day stay counts as one day; reversed dates give a negative value."""
    days = F.datediff(discharge_date, admission_date)
    return F.when(days == 0, 1).otherwise(days)


def age_in_years(
    birth_date: Column | str, admission_date: Column | str, rounded: bool = True
) -> Column:
    """Return the age at admission, rounded to the nearest year unless ``rounded`` is False."""
    years = F.datediff(admission_date, birth_date) / DAYS_PER_YEAR
    return F.round(years) if rounded else years


def died(status: Column | str = "status") -> Column:
    """Check whether the discharge status indicates death. Never returns null."""
    return to_column(status).eqNullSafe(STATUS_DIED)


def standard_poa(poa: Column | str) -> Column:
    """Normalize a present-on-admission indicator so that both exempt codes (``E`` and ``1``) become ``1``."""
    poa = to_column(poa)
    return F.when(poa == "E", "1").otherwise(poa)


def reported_poa(poa: Column | str) -> Column:
    """Normalize a present-on-admission indicator for the long-format tables, filling nulls with an empty string."""
    return or_default(standard_poa(poa), "")


def procedure_date(date_text: Column | str, admission_date: Column | str) -> Column:
    """Parse a procedure date, defaulting to the admission date if missing. Malformed dates become null."""
    return F.when(to_column(date_text).isNull(), to_column(admission_date)).otherwise(
        parse_date(date_text)
    )


def diagnosis_category(code: Column | str) -> Column:
    """Return the category (first three characters) of a diagnosis code."""
    return F.substring(code, 1, 3)


def short_zip(zip_code: Column | str) -> Column:
    """Return a ZIP code without its four-digit extension."""
    return F.substring(zip_code, 1, 5)


def count_filled_slots(slots: Column | str) -> Column:
    """Count the non-null elements of an array."""
    return F.size(F.array_compact(slots))
