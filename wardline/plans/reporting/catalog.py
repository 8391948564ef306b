"""Metric definitions and quarterly settings for facility reports."""

from __future__ import annotations

from dataclasses import dataclass

# Maps source metric codes to report codes.
REPORT_CODES = {"M30": "30D M", "R30": "30D R", "RS30": "30D RS", "L": "A", "S": "H"}

# Maps source titles to shorter report titles.
REPORT_TITLES = {
    "30 Day Mortality - Heart Attack": "30 Day Mortality - AMI",
    "30 Day Mortality - Heart Failure": "30 Day Mortality - HF",
    "30 Day Mortality - Pneumonia": "30 Day Mortality - PN",
    "30 Day Readmit - Heart Attack": "30 Day Readmit - AMI",
    "30 Day Readmit - Heart Failure": "30 Day Readmit - HF",
    "30 Day Readmit - Pneumonia": "30 Day Readmit - PN",
    "30 Day Readmit - Total Joint": "30 Day Readmit - Joint",
    "SAF 30 Day Readmit - Heart Failure": "SAF 30 Day Readmit - HF",
    "SAF 30 Day Readmit - Pneumonia": "SAF 30 Day Readmit - PN",
    "SAF 30 Day Readmit - Total Joint": "SAF 30 Day Readmit - Joint",
}

# The headline metrics and their labels in the two-by-two plot.
HEADLINE_LABELS = {
    "M": "RAMI",
    "C": "ECRI",
    "A": "LOS",
    "$": "Costs",
    "R": "HW Read",
    "30D M": "30D Mort",
    "30D R": "30D Read",
    "H": "HCAHPS",
    "OM": "Op Marg",
    "O": "Overall",
    "MSPB": "MSPB",
}
MAJOR_METRICS = (*HEADLINE_LABELS, "30D RS")
LENGTH_OF_STAY = "A"
OVERALL = "O"
SPENDING = "MSPB"

# Patient cohort breakdowns for three of the major metrics.
COHORTS = {
    "30D R": ("R30-CA", "R30-CO", "R30-HA", "R30-HF", "R30-PN", "R30-ST", "R30-TJ"),
    "30D M": ("M30-CA", "M30-CO", "M30-HA", "M30-HF", "M30-PN", "M30-ST"),
    "30D RS": ("RS30-CA", "RS30-CO", "RS30-HA", "RS30-HF", "RS30-PN", "RS30-TJ"),
}

# Report codes for the infection measures (composite first), and aliases for source measure names.
INFECTION_COMPOSITE = "I"
INFECTION_CODES = (
    INFECTION_COMPOSITE,
    "I-CAUTI",
    "I-CDIFF",
    "I-CLABSI",
    "I-MRSA",
    "I-SSI-CS",
    "I-SSI-HY",
)
INFECTION_CODE_ALIASES = {"CDIF": "CDIFF", "SSI Colon": "SSI-CS", "SSI Hyst": "SSI-HY"}

# Spending is scored only against this benchmark.
TOP_DECILE = "Top Decile"


@dataclass(frozen=True)
class ReportSettings:
    """Settings for a quarterly report run. Claims and spending metrics arrive later than the other metrics."""

    benchmark: str = TOP_DECILE
    quarter: str = "2023 Q2"
    claims_quarter: str = "2022 Q2"
    spending_year: str = "2020"
    infection_quarter: str = "2023 Q2"
    suffix: str = "_2023q2"

    @property
    def current_periods(self) -> dict[str, str]:
        """The latest period of each metric that is compared with award winners."""
        return {
            **dict.fromkeys(
                ("M", "C", "A", "$", "R", "30D R", "H", "OM"), self.quarter
            ),
            **dict.fromkeys(("30D M", "30D RS"), self.claims_quarter),
            SPENDING: self.spending_year,
        }
