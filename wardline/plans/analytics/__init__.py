"""Analyses of the current encounters: coding, volumes, corrections, patients and estimates."""
