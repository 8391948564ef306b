"""Facility reporting: dashboard tables from quality metrics and infection counts."""
