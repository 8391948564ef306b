"""Expose a release's tables to SQL clients through catalog views or JDBC."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from wardline.operators.checks import reconcile_counts
from wardline.sources.releases import Release


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_views(release: Release, tables: Sequence[str], database: str) -> None:
    """Create or replace one catalog view per table over the release's files. No data is copied."""
    for table in tables:
        query = " UNION ALL ".join(
            f"SELECT * FROM parquet.{_quote_identifier(path)}"
            for path in release.folders(table)
        )
        release.spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{_quote_identifier(table)} AS {query}"
        )


def copy_to_jdbc(
    release: Release,
    tables: Sequence[str],
    url: str,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Truncate and reload the matching database tables, then reconcile their row counts with the release.

    Table definitions are preserved. Tables are loaded sequentially, not atomically, so readers may see a mix
    of old and new data. After a failure, retry with the same release.
    """
    options = {
        "truncate": "true",
        "batchsize": "10000",
        "numPartitions": "16",
        **(properties or {}),
    }
    for table in tables:
        source_df = release.read(table)
        source_df.write.jdbc(url, table, "overwrite", options)
        count_df = release.spark.read.jdbc(
            url, f"(SELECT COUNT(*) AS n FROM {table}) counted", properties=options
        )
        reconcile_counts({table: count_df.first()[0]}, {table: source_df.count()})
