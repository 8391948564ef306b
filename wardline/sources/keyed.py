"""Append-only tables that support key lookups without scanning the full history.

Rows are stored as plain Parquet, clustered by key hash into bucket directories, row groups and small
pages. A lookup reads only the matching buckets and pushes the hashes down as a filter, so that Parquet's
indexes skip all other pages. It reads about one page per key per previous load, regardless of which
providers the keys belong to or how large the history is.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from wardline.operators.columns import union_by_name
from wardline.operators.joins import matched_rows
from wardline.sources import files
from wardline.sources.releases import Draft, Release
from wardline.workspace import checkpoint, configured

PAGE_ROWS = 64
ROW_GROUP_BYTES = 2**21
BUCKET_ROWS = 2**20
HASHES_PER_SCAN = 500
MAX_SOUGHT_KEYS = 100_000

_HASH = "key_hash"
_HASH_BITS = 62
_BUCKET = "key_bucket"

# Spark pushes IN lists longer than this threshold down as a single min/max range, which defeats page skipping.
_LISTED_VALUES = "spark.sql.parquet.pushdown.inFilterThreshold"


@dataclass(frozen=True)
class KeyedTable:
    """A narrow, hash-bucketed release table. ``compact`` merges superseded rows, as in ``Draft.append``."""

    name: str
    keys: Sequence[str]
    compact: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def _hash(self) -> Column:
        return F.shiftrightunsigned(F.xxhash64(*self.keys), 64 - _HASH_BITS).alias(
            _HASH
        )

    def _write(self, rows: DataFrame, path: str, count: int) -> None:
        """Write rows by hash bucket. A bucket ID is a 1 bit followed by a hash prefix that grows with ``count``."""
        prefix_bits = (count // BUCKET_ROWS).bit_length()
        bucket_id = F.shiftright(_HASH, _HASH_BITS - prefix_bits) + 2**prefix_bits
        bucketed_df = (
            rows.select("*", self._hash())
            .withColumn(_BUCKET, bucket_id)
            .hint("rebalance", _BUCKET)
        )
        options = {
            "parquet.block.size": ROW_GROUP_BYTES,
            "parquet.page.row.count.limit": PAGE_ROWS,
            "parquet.page.size.row.check.min": PAGE_ROWS,
            # With dictionary encoding, reading one page would require loading the column's entire dictionary.
            "parquet.enable.dictionary": False,
        }
        bucketed_df.sortWithinPartitions(_BUCKET, _HASH).write.options(
            **options
        ).parquet(path, partitionBy=_BUCKET)

    def _appended_rows(self, release: Release) -> int:
        return release.tables.get(self.name, {}).get("appended_rows", 0)

    def append(
        self, draft: Draft, rows: DataFrame, at_most: int | None = None
    ) -> DataFrame:
        """Append rows and return them as stored. Runs a count first unless ``at_most`` provides an estimate."""
        previous_count = self._appended_rows(draft)
        count = rows.count() if at_most is None else at_most

        def write_bucketed(df: DataFrame, path: str) -> None:
            self._write(df, path, count if df is rows else df.count())

        appended_df = draft.append(self.name, rows, self.compact, write_bucketed)
        draft.tables[self.name]["appended_rows"] = previous_count + count
        return appended_df

    def _seek(self, release: Release, hashes: Sequence[int]) -> DataFrame:
        """Return the rows matching ``hashes``, plus all rows from unbucketed directories."""
        buckets = {}
        for folder in release.folders(self.name):
            partition_specs = [
                name.partition("=") for name in files.list_names(release.spark, folder)
            ]
            buckets[folder] = {
                int(bucket_id)
                for column, _, bucket_id in partition_specs
                if column == _BUCKET
            }

        def scan_hashes(hash_batch: Sequence[int]) -> DataFrame:
            paths = []
            for folder, bucket_ids in buckets.items():
                prefix_bits = max(bucket_ids, default=1).bit_length() - 1
                target_ids = {
                    (value >> _HASH_BITS - prefix_bits) + 2**prefix_bits
                    for value in hash_batch
                }
                paths += [
                    f"{folder}/{_BUCKET}={bucket_id}"
                    for bucket_id in target_ids & bucket_ids
                ]
            rows = release.scan(self.name, paths, StructField(_HASH, LongType()))
            return rows.filter(
                f"{_HASH} IN ({', '.join(f'{value}L' for value in hash_batch)})"
            ).drop(_HASH)

        unbucketed_df = release.scan(
            self.name,
            [folder for folder, bucket_ids in buckets.items() if not bucket_ids],
        )
        return union_by_name(
            [unbucketed_df, *map(scan_hashes, batched(sorted(hashes), HASHES_PER_SCAN))]
        )

    def fetch(self, release: Release, incoming_df: DataFrame) -> DataFrame:
        """Return a checkpoint of the stored rows whose keys appear in ``incoming_df``. Triggers Spark jobs.

        Falls back to a full table scan, with the same result, if the lookup would touch most pages
        or has more than ``MAX_SOUGHT_KEYS`` keys.
        """
        max_keys = min(self._appended_rows(release) // PAGE_ROWS, MAX_SOUGHT_KEYS)
        hashes = [
            row[_HASH]
            for row in incoming_df.select(self._hash()).distinct().take(max_keys + 1)
        ]
        stored_df = (
            self._seek(release, hashes)
            if len(hashes) <= max_keys
            else release.read(self.name)
        )
        with configured(release.spark, _LISTED_VALUES, HASHES_PER_SCAN):
            return checkpoint(matched_rows(stored_df, incoming_df, self.keys))
