"""DataFrame transformations that produce the user-facing results.

In each subpackage, ``queries`` runs them on a directory of Parquet tables, and ``sql`` provides the
DuckDB SQL reference implementations that the tests compare them against.
"""
