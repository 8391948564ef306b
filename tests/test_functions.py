"""Tests comparing column expressions with hand-computed values. Malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparing import create_df
from wardline.functions import measures, periods, recodes, stays, values


@pytest.fixture
def check(spark):
    """Assert that an expression of the column ``x`` maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases: dict) -> None:
        assert (
            dict(create_df(spark, x=list(cases)).select("x", expression).collect())
            == cases
        )

    return assert_cases


@pytest.mark.parametrize("ansi", [True, False])
def test_parsers_accept_only_well_formed_input(check, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    invalid_dates = [
        "02302023",
        "02292023",
        "1012023",
        "12319999",
        "12311677",
        "00012023",
        "01012023\n",
        " 1012023",
        None,
    ]
    valid_dates = {
        "02292024": date(2024, 2, 29),
        "01011678": date(1678, 1, 1),
        "12312261": date(2261, 12, 31),
    }
    check(values.parse_date("x"), valid_dates | dict.fromkeys(invalid_dates))
    invalid_numbers = [
        "1,204.50",
        "$8",
        "1d",
        "1f",
        "Infinity",
        "1e999",
        "0x1p3",
        ".",
        "1e",
        "\t1",
        "1\n",
        None,
    ]
    valid_numbers = {" 940.10 ": 940.1, "1.25E4": 12500, "+.5": 0.5, "-3.": -3}
    check(values.parse_number("x"), valid_numbers | dict.fromkeys(invalid_numbers))
    check(
        values.parse_integer("x"),
        {"01": 1, " -7 ": -7, "+3": 3} | dict.fromkeys(["2.0", "1234567890", "1e2"]),
    )


def test_null_is_not_malformed(check):
    check(
        values.is_malformed("x", values.parse_date),
        {"02302023": True, "01012023": False, None: False},
    )


def test_is_in_and_flag_treat_null_as_false(check):
    check(
        ~values.is_in("x", ("000000",)), {"000000": False, "000001": True, None: True}
    )
    check(~values.is_in("x", ()), {"000000": True, None: True})
    check(values.flag(F.col("x") > 1), {2: 1, 1: 0, None: 0})


def test_recode_functions_handle_unmapped_values_differently(check):
    check(
        recodes.map_values("x", {"M30": "30D M"}),
        {"M30": "30D M", "M30-HA": None, None: None},
    )
    check(
        recodes.recode_values("x", {"M30": "30D M"}),
        {"M30": "30D M", "M30-HA": "M30-HA", None: None},
    )
    replacements = {"Female": "F", "Male": "M", "Unknown": "U"}
    check(
        recodes.replace_substrings("x", replacements),
        {"Female": "F", "male": "male", "Unknown sex": "U sex"},
    )


def test_length_of_stay_adjusts_only_same_day_stays(check):
    admit_date = F.lit(date(2023, 1, 10))
    discharge_date = F.date_add(admit_date, F.col("x").cast("int"))
    check(
        stays.length_of_stay(admit_date, discharge_date),
        {0: 1, 3: 3, -1: -1, None: None},
    )


def test_age_is_rounded_to_the_nearest_year_or_left_fractional(check):
    admit_date = F.lit(date(2023, 1, 1))
    check(stays.age_in_years("x", admit_date), {date(2000, 6, 1): 23, None: None})
    check(
        stays.age_in_years("x", admit_date, rounded=False),
        {date(2000, 6, 1): 8249 / 365.25},
    )


def test_ratios_are_null_when_denominator_is_zero_or_below_threshold(check):
    check(measures.percent(F.lit(1), "x"), {4: 25, 0: None})
    check(
        measures.observed_expected_ratio(F.lit(0.0), "x"),
        {0.9999999999: 0, 0.999: None, 0.0: None, None: None},
    )


def test_rolling_years_count_back_from_the_last_quarter(check):
    null_cases = dict.fromkeys(
        ["2019 Q2", "2023 Q3", "2020", "2022.0 Q1", "2022 Q5", None]
    )
    in_range_cases = {"2019 Q3": "Year 1", "2020 Q3": "Year 2", "2023 Q2": "Year 4"}
    check(periods.rolling_year("x", "2023 Q2"), in_range_cases | null_cases)
    check(
        periods.rolling_year("x", "2024 Q4", years=2),
        {"2022 Q4": None, "2023 Q1": "Year 1", "2024 Q1": "Year 2"},
    )
    with pytest.raises(ValueError):
        periods.rolling_year("x", "2023")
