"""Small input tables of synthetic edge-case data. Many values are deliberately malformed.

Values are sampled from small sets, so that duplicates, ties, conflicts and key collisions are common.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wardline import layout
from wardline.plans.reporting import catalog
from wardline.sources.tables import (
    FACILITY_MEASURES,
    QUARTERLY_MEASURES,
    SCHEMAS,
    table_path,
)

MISSING = [None, "", "NULL", "N/A", "nan"]
PROVIDERS = (
    ["000417"] * 6 + ["000018", "000019", "000020"] * 2 + ["000000", " 000417", "é1"]
)
EDGE_CASE_STRINGS = [
    'say "hi"',
    '"',
    '""',
    "a|b",
    "back\\slash\\",
    '\\"',
    " padded ",
    " ",
    "two\nlines",
    "cr\r\nlf",
    "#1",
    "😀",
    "￮",
]
BAD_DATES = [
    "02302023",
    "1012023",
    "12319999",
    "01011677",
    "2023-01-05",
    "01052023 ",
    "01052023\n",
    "٠١٠٥٢٠٢٣",
]
AMOUNTS = ["0", "10", "10.00", "-5.5", "0.1", "0.25", "1.25E2", " 7.5 ", "+3.", ".5"]
BAD_AMOUNTS = ["1,204.50", "#DIV/0!", "1d", "Infinity", "1e999", "0x10", "1_0", "\t5"]
DIAGNOSIS_CODES = [
    "A01",
    "A011",
    "A02",
    "B10",
    "b10",
    "B1.0",
    "C77",
    "D05",
    "Z9",
    "😀",
    "￮",
]
POA_VALUES = ["Y", "Y", "N", "E", "1", "y", "U"]
ATTRIBUTE_CODES = ["1", "2", "6", "9", "90"]
SEQUENCES = [
    "1",
    "2",
    "3",
    "4",
    "5",
    "01",
    " 2",
    "+3",
    "31",
    "32",
    "41",
    "42",
    "0",
    "-1",
    "2.0",
    "x",
    "70000",
    "999999999",
]
FACILITIES = [
    ("000417", "North/South: Care", "NS"),
    ("000018", 'Clínica "Sol", Este', "CS"),
    ("000019", "007", "OO"),
    ("000020", "007", "O2"),
]
METRIC_CODES = [
    "M",
    "L",
    "A",
    "S",
    "O",
    "$",
    "MSPB",
    "M30",
    "R30",
    "RS30",
    "M30-HF",
    "R30-TJ",
    "RS30-HA",
    "I",
    "?",
]
TITLES = [
    "Deaths",
    "30 Day Mortality - Heart Failure",
    "30 Day Mortality - HF",
    "SAF 30 Day Readmit - Heart Attack",
]
PERIODS = [
    "2023 Q2",
    "2023 Q2",
    "2023 Q1",
    "2022 Q3",
    "2022 Q2",
    "2020",
    "2023 Q5",
    "2023Q1",
]
CLASSES = ["Teaching", "Community"]


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty and omitted columns are null."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, table_path(str(data_dir), name))
    return str(data_dir)


def build_legacy_line(
    values: Mapping[str, str | None],
    fields: int = layout.LEGACY_FIELD_COUNT,
    remark: str = "",
) -> bytes:
    """Encode flat-layout values as a legacy line, with ``remark`` in an unused field."""
    column_positions = dict(layout.LEGACY_HEADER_POSITIONS)
    for array, positions in layout.LEGACY_SLOT_POSITIONS.items():
        column_positions.update(zip(layout.SLOT_ARRAYS[array], positions))
    cells = {
        position: values.get(name) or "" for name, position in column_positions.items()
    } | {4: remark}
    field_values = [cells.get(position, "") for position in range(fields)]
    quoted = [
        (
            '"' + text.replace('"', '""') + '"'
            if "|" in text or text.startswith('"')
            else text
        )
        for text in field_values
    ]
    return "|".join(quoted).encode("cp1252", "replace")


class EdgeCaseTableGenerator:
    """Generates reproducible edge-case input tables from a random seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, typical_values: Sequence, edge_cases: Sequence = ()) -> object:
        return self.random.choice(
            [*MISSING, *edge_cases] if self.random.random() < 0.12 else typical_values
        )

    def day(self, day: date) -> object:
        return self.pick([day.strftime("%m%d%Y")], BAD_DATES)

    def key(self) -> dict:
        pcn = (
            "01HOT"
            if self.random.random() < 0.25
            else f"{self.random.randrange(60):03d}"
        )
        return {
            "provnum": self.pick(PROVIDERS),
            "pcn": self.pick([pcn], ["7", "😀", "￮"]),
        }

    def encounter(self) -> dict:
        admit_date = date(2022, 12, 25) + timedelta(
            self.random.choice([*range(12), -100, 36, 37, 38, 130])
        )
        row = {
            **self.key(),
            "mrn": self.pick(
                [f"m{self.random.randrange(25)}"] * 4
                + [self.random.choice(EDGE_CASE_STRINGS)],
                ["000000000"] * 4,
            ),
            "admdate": self.day(admit_date),
            "disdate": self.day(admit_date + timedelta(self.random.randint(-1, 4))),
            "dob": self.day(
                self.random.choice(
                    [date(1950, 2, 28), date(1678, 1, 1), date(2022, 12, 30)]
                )
            ),
            "totalclm": self.pick(AMOUNTS, BAD_AMOUNTS),
            "zip": self.pick(["11111", "11111-2222", "22222", "333"]),
            "sex": self.pick(
                ["F", "F", "M"], ["U", "f", "Female", "Unknown sex", "male"]
            ),
            "status": self.pick(["01", "02", "02", "20"]),
            **{
                name: self.pick(ATTRIBUTE_CODES, ["😀", "￮"])
                for name in ("race", "admtype", "admsrc", "paycode1")
            },
            **{
                name: self.pick(["D1", "D2", "D3", "D4"])
                for name in ("attmd", "opermd", "conmd1", "conmd2", "conmd3")
            },
        }
        for family in layout.FAMILIES:
            slots = list(range(self.random.randrange(4)))
            slots += self.random.sample(range(family.size), self.random.randrange(2))
            for slot in [*slots, *[family.size - 1] * (self.random.random() < 0.1)]:
                details = {
                    "dx": self.pick(POA_VALUES),
                    "px": self.day(admit_date + timedelta(self.random.randint(-2, 5))),
                    "charge": self.pick(AMOUNTS, BAD_AMOUNTS),
                }
                row[family.code_columns[slot]] = self.pick(DIAGNOSIS_CODES)
                row[family.detail_columns[slot]] = details[family.label]
        return row

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        """Add one duplicate per three rows, some modified in one column, and return the shuffled result."""
        duplicates = [dict(row) for row in self.random.choices(rows, k=len(rows) // 3)]
        for duplicate in duplicates[::2]:
            name = self.random.choice(
                [name for name in duplicate if name not in ("list_name", "sheet_name")]
            )
            duplicate[name] = self.random.choice(rows).get(name)
        return self.random.sample(rows + duplicates, len(rows) + len(duplicates))

    def extracts(self) -> list[dict]:
        rows = self.with_repeats([self.encounter() for _ in range(450)]) + [
            {},
            {"mrn": "NULL", "secdx40": ""},
        ]
        line_ids = self.random.sample(range(-50, 5_000), len(rows))
        arrival_times = [
            datetime(2023, 1, 1, 23, 59, 59),
            datetime(2023, 1, 2),
            datetime(2023, 3, 12, 2, 30),
        ]
        choice = self.random.choice
        return [
            row
            | {
                "line_id": line_id,
                "batch_no": choice([-1, 0, 2, 4, 10]),
                "received_at": choice(arrival_times),
            }
            for row, line_id in zip(rows, line_ids)
        ]

    def legacy(self) -> list[dict]:
        encounters = [
            {
                **self.encounter(),
                "provnum": self.pick(["999000417", "x999000417x", "000018"]),
            }
            for _ in range(60)
        ]
        field_counts = [521] * 6 + [1, 20, 340, 530]
        remarks = ["", "€ – Š", 'a|"b"']
        lines = [
            build_legacy_line(
                encounter, self.random.choice(field_counts), self.random.choice(remarks)
            )
            for encounter in self.random.choices(encounters, k=140)
        ]
        lines += [b"", b"", b" ", b"|", b'""', b"E|\x81\x8d\x80\x9f\xff|1|000018"]
        shuffled = self.random.sample(lines, len(lines))
        return [
            {"line_id": 3 * index, "raw_line": line}
            for index, line in enumerate(shuffled)
        ]

    def children(
        self, table: str, detail_values: Sequence[str], count: int
    ) -> list[dict]:
        seq_col, code_col, detail_col = SCHEMAS[table].names[2:]
        rows = [
            {
                **self.key(),
                seq_col: self.pick(SEQUENCES),
                code_col: self.pick(DIAGNOSIS_CODES),
                detail_col: self.pick(detail_values),
            }
            for _ in range(count)
        ]
        return self.with_repeats(rows)

    def facility(self) -> dict:
        columns = ("medicare_id", "facility_name", "facility_abbreviation")
        return {
            name: self.pick([value])
            for name, value in zip(columns, self.random.choice(FACILITIES))
        }

    def metrics(self, measures: Sequence[str], count: int) -> list[dict]:
        rows = [
            {
                **self.facility(),
                "benchmark_name": self.pick(
                    ["Top Decile"] * 4 + ["Peer Median"], ["top decile"]
                ),
                "metric_code": self.pick(METRIC_CODES),
                "metric_description": self.pick(TITLES),
                "benchmark_class": self.pick(CLASSES),
                "year_quarter": self.pick(PERIODS),
                **{name: self.pick(AMOUNTS, BAD_AMOUNTS) for name in measures},
            }
            for _ in range(count)
        ]
        return self.with_repeats(rows)

    def infections(self) -> list[dict]:
        return [
            {
                "facility_id": self.pick(PROVIDERS),
                "measure_name": self.pick(
                    ["CAUTI", "CDIF", "CDIFF", "SSI Colon", "mrsa"]
                ),
                "report_year": self.pick(["2019", "2020", "2023"], ["2022.0", " 2023"]),
                "quarter_number": self.pick(["1", "2", "3", "4"], ["Q2", "02", "5"]),
                "observed_c": self.pick(["0", "1", "3"], BAD_AMOUNTS),
                "expected_c": self.pick(
                    ["0", "0.1", "0.3", "0.6", "1", "-0.1"], BAD_AMOUNTS
                ),
            }
            for _ in range(700)
        ]

    def lookups(self) -> list[dict]:
        code_lists = dict.fromkeys(
            ("admsrc", "admtype", "paycode1", "race"), ["1", "2", "9"]
        )
        code_lists |= {"status": ["01", "20"], "sex": ["F"]}
        code_lists["metric"] = ["M", "A", "30D M", "M30-HF", "R30-TJ", "I", "I-CDIFF"]
        rows = [
            {"list_name": name, "code": code, "description": self.pick(TITLES)}
            for name, codes in code_lists.items()
            for code in [*codes, self.pick(codes + MISSING)]
        ]
        return self.with_repeats(rows)

    def benchmarks(self) -> list[dict]:
        ratios = [0.5, 1.25, None, float("nan")]
        return [
            {
                "sheet_name": self.random.choice(["class", "infection"]),
                "metric_code": self.pick(
                    ["M", "A", "MSPB", "30D M", *catalog.INFECTION_CODES[:3]]
                ),
                "benchmark_class": self.random.choice([*CLASSES, *MISSING[:2]]),
                **{
                    name: self.random.choice(ratios)
                    for name in ("winners", "non_winners", "expected_sir")
                },
            }
            for _ in range(40)
        ]

    def tables(self) -> dict[str, list[dict]]:
        names = ["Abe", "abe", "Émile", None, "NULL"]
        return {
            "encounter_extracts": self.extracts(),
            "legacy_records": self.legacy(),
            "split_discharges": self.with_repeats(
                [self.encounter() for _ in range(150)]
            ),
            "split_diagnoses": self.children("split_diagnoses", POA_VALUES, 1_200),
            "split_procedures": self.children(
                "split_procedures", ["12262022", "01022023", "02302023"], 300
            ),
            "physicians": [
                {
                    "phy_id": self.pick(["D1", "D2", "D3"]),
                    "phy_name": self.pick(names),
                    "specialty": self.pick(names),
                }
                for _ in range(10)
            ],
            "code_lookups": self.lookups(),
            "hospitals": [
                {
                    **self.facility(),
                    "benchmark_class": self.pick(CLASSES),
                    "quarters_available": quarter_count,
                }
                for quarter_count in ("7", "07", "6", "5", "7.0", "", None)
            ],
            "facility_metrics": self.metrics(FACILITY_MEASURES, 150),
            "quarterly_metrics": self.metrics(QUARTERLY_MEASURES, 1_200),
            "infection_counts": self.infections(),
            "peer_benchmarks": self.benchmarks(),
            "monthly_deliveries": self.extracts(),
        }
