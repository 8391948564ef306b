"""Default settings for the built-in queries. Jobs and plans take these values as arguments."""

from datetime import date

from wardline.plans.reporting.catalog import ReportSettings

ORGANIZATION = "Example Health"
LEGACY_PROVIDERS = {"999000417": "000417"}
REPORT_SETTINGS = ReportSettings()
FIRST_SCORED_DAY = date(2023, 1, 1)
