"""Schema definitions for the standard encounter layout and the legacy layout that is converted to it.

An encounter has two representations. Files use the *flat* form: 264 string columns. Plans use the *record*
form: the 20 header columns plus an array of codes and an array of details for each slot family. Trailing
empty slots are trimmed from the arrays, so a record is much smaller than a flat row.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain


@dataclass(frozen=True)
class SlotFamily:
    """A repeating group of numbered slots, each with a code field and a detail field."""

    label: str
    name: str
    detail_name: str
    code_columns: tuple[str, ...]
    detail_columns: tuple[str, ...]

    @property
    def size(self) -> int:
        return len(self.code_columns)

    @property
    def flat_columns(self) -> tuple[str, ...]:
        return tuple(chain.from_iterable(zip(self.code_columns, self.detail_columns)))

    @property
    def codes(self) -> str:
        """Name of the record column that holds the codes."""
        return f"{self.label}_codes"

    @property
    def details(self) -> str:
        """Name of the record column that holds the details."""
        return f"{self.label}_details"


def _numbered_columns(pattern: str, count: int) -> tuple[str, ...]:
    return tuple(pattern.format(number) for number in range(1, count + 1))


# The header fields of the standard layout, in file order.
HEADER_COLUMNS = (
    "provnum",
    "pcn",
    "mrn",
    "spttype",
    "admdate",
    "disdate",
    "totalclm",
    "zip",
    "dob",
    "sex",
    "race",
    "admtype",
    "admsrc",
    "status",
    "attmd",
    "opermd",
    "conmd1",
    "conmd2",
    "conmd3",
    "paycode1",
)

DIAGNOSES = SlotFamily(
    label="dx",
    name="diagnoses",
    detail_name="poa",
    code_columns=("prdiag", *_numbered_columns("secdx{}", 40)),
    detail_columns=("prdiagpoa", *_numbered_columns("secdx{}poa", 40)),
)
PROCEDURES = SlotFamily(
    label="px",
    name="procedures",
    detail_name="date",
    code_columns=("prproc", *_numbered_columns("secprc{}", 30)),
    detail_columns=("prprdate", *_numbered_columns("secdat{}", 30)),
)
CHARGES = SlotFamily(
    label="charge",
    name="charges",
    detail_name="amount",
    code_columns=_numbered_columns("revcod{}", 50),
    detail_columns=_numbered_columns("charge{}", 50),
)
FAMILIES = (DIAGNOSES, PROCEDURES, CHARGES)
CODED_FAMILIES = (DIAGNOSES, PROCEDURES)

FLAT_COLUMNS = HEADER_COLUMNS + tuple(
    chain.from_iterable(family.flat_columns for family in FAMILIES)
)

# Maps each array column of a record to its corresponding flat columns.
SLOT_ARRAYS = {
    array: columns
    for family in FAMILIES
    for array, columns in (
        (family.codes, family.code_columns),
        (family.details, family.detail_columns),
    )
}
RECORD_COLUMNS = HEADER_COLUMNS + tuple(SLOT_ARRAYS)

# Records read from flat rows also retain these columns to allow column pruning: a plan that needs only the
# principal codes reads two columns instead of 72.
PRINCIPAL_CODES = ("prdiag", "prproc")

ENCOUNTER_KEY = ("provnum", "pcn")
VERSION_ORDER = ("batch_no", "line_id")
REQUIRED_FIELDS = ("provnum", "pcn", "mrn", "admdate", "disdate", "totalclm", "dob")
HEADER_DATES = ("admdate", "disdate", "dob")

# Codes with a fixed meaning in submissions.
STATUS_DIED = "20"
STATUS_TRANSFERRED = "02"
UNKNOWN_PAYER = "90"
PLACEHOLDER_PROVIDER = "000000"
PLACEHOLDER_MRN = "000000000"

# Zero-based positions of the fields read from a legacy line.
LEGACY_FIELD_COUNT = 521
LEGACY_HEADER_POSITIONS = {
    "pcn": 1,
    "provnum": 3,
    "dob": 7,
    "admdate": 8,
    "mrn": 9,
    "zip": 11,
    "sex": 13,
    "race": 14,
    "admtype": 16,
    "admsrc": 17,
    "status": 18,
    "disdate": 19,
    "totalclm": 30,
    "attmd": 505,
    "opermd": 507,
    "conmd1": 509,
    "conmd2": 510,
    "conmd3": 511,
    "paycode1": 520,
}
LEGACY_SLOT_POSITIONS = {
    DIAGNOSES.codes: range(336, 398, 2),
    DIAGNOSES.details: range(337, 398, 2),
    PROCEDURES.codes: range(411, 504, 3),
    PROCEDURES.details: range(412, 504, 3),
}
