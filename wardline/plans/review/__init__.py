"""Data quality review: typed discharge, diagnosis and procedure tables and their validation checks."""
