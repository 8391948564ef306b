"""Atomic publishing of a job's outputs, without overwriting or deleting data.

A run writes plain Parquet or text to a new directory under ``<root>/data``, then commits a manifest,
``<root>/releases/<number>.json``, that lists each table's directories and the run's metrics.
Readers use the latest manifest, so incomplete runs are never visible, multiple tables are updated
atomically, and reruns cannot duplicate rows. Only one run may write to a root at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from wardline.sources import files
from wardline.workspace import run_concurrently, scratch_folder

LOG = logging.getLogger(__name__)

# Once an append-only table has this many directories, the most recent ones are compacted.
MAX_FOLDERS = 32


@dataclass
class Release:
    """A published snapshot of an output directory. Release 0 is the empty state before the first run."""

    spark: SparkSession
    root: str
    number: int = 0
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    figures: dict[str, Any] = field(default_factory=dict)

    def folders(self, table: str) -> list[str]:
        """Return the data directories of a table or file output."""
        return [f"{self.root}/{folder}" for folder in self.tables[table]["folders"]]

    def path(self, table: str) -> str:
        """Return the path of an output stored in a single directory."""
        (folder,) = self.folders(table)
        return folder

    def partitions(self, table: str) -> dict[str, str]:
        """Map partition values to root-relative directories for a table written by ``replace_partitions``."""
        return {
            folder.rpartition("=")[2]: folder
            for folder in self.tables.get(table, {}).get("folders", [])
        }

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a Parquet table, optionally limited to the given partitions."""
        folders = self.folders(table)
        if partitions is not None:
            folders = [
                folder for folder in folders if folder.rpartition("=")[2] in partitions
            ]
        return self.scan(table, folders)

    def scan(
        self, table: str, folders: list[str], *extra_fields: StructField
    ) -> DataFrame:
        """Read the given table directories, plus ``extra_fields`` that are in the files but not the table schema."""
        metadata = self.tables[table]
        reader = self.spark.read.schema(
            StructType([*StructType.fromJson(metadata["schema"]), *extra_fields])
        )
        return reader.parquet(
            *folders, recursiveFileLookup=metadata.get("appended", False)
        )

    def draft(self) -> Draft:
        """Start the next release, which inherits this release's tables until they are replaced."""
        return Draft(self.spark, self.root, self.number + 1, dict(self.tables))


@dataclass
class Draft(Release):
    """An uncommitted release, visible only to its own run until ``publish`` is called."""

    attempt: str = field(default_factory=lambda: uuid.uuid4().hex[:12])

    def _folder(self, table: str) -> str:
        return f"data/{self.number:08d}-{self.attempt}/{table}"

    def new_path(self, name: str) -> str:
        """Register a non-Parquet output, such as a delimited file, and return the path to write it to."""
        self.tables[name] = {"folders": [self._folder(name)]}
        return self.path(name)

    def write(
        self, table: str, df: DataFrame, partition_by: list[str] | None = None
    ) -> None:
        """Replace the table's contents with ``df``."""
        df.write.parquet(f"{self.root}/{self._folder(table)}", partitionBy=partition_by)
        self.tables[table] = {
            "folders": [self._folder(table)],
            "schema": df.schema.jsonValue(),
        }

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write multiple tables concurrently."""
        run_concurrently(
            self.spark,
            *[partial(self.write, table, df) for table, df in tables.items()],
        )

    def store(self, table: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back to avoid recomputation."""
        self.write(table, df)
        return self.read(table)

    def append(
        self,
        table: str,
        df: DataFrame,
        compact: Callable[[DataFrame], DataFrame] = lambda df: df,
        write_fn: Callable[[DataFrame, str], None] = lambda df, path: df.write.parquet(
            path
        ),
    ) -> DataFrame:
        """Append rows to a table and return only the new rows, read back from storage.

        ``compact`` merges superseded rows; it is applied once the table reaches ``MAX_FOLDERS`` directories.
        ``write_fn`` writes to a new directory and may organize the files into subdirectories.
        """
        existing_folders = self.tables.get(table, {}).get("folders", [])
        if len(existing_folders) >= MAX_FOLDERS:
            existing_folders = self._merge_newest(
                table, lambda rows, path: write_fn(compact(rows), path)
            )
        folder = self._folder(table)
        write_fn(df, f"{self.root}/{folder}")
        self.tables[table] = {
            "folders": [*existing_folders, folder],
            "schema": df.schema.jsonValue(),
            "appended": True,
        }
        return self.scan(table, [f"{self.root}/{folder}"])

    def _merge_newest(
        self, table: str, write_fn: Callable[[DataFrame, str], None]
    ) -> list[str]:
        """Compact the table's most recent directories and return the updated directory list.

        An older directory is included only once the newer ones total half its size, so a large base is rarely rewritten.
        """
        paths = self.folders(table)
        sizes = [files.get_folder_size(self.spark, path) for path in paths]
        start_index = len(paths) - 2
        while start_index and sizes[start_index - 1] <= 2 * sum(sizes[start_index:]):
            start_index -= 1
        compacted_folder = self._folder(f"{table}-compacted")
        write_fn(
            self.scan(table, paths[start_index:]), f"{self.root}/{compacted_folder}"
        )
        return [*self.tables[table]["folders"][:start_index], compacted_folder]

    def replace_partitions(
        self, table: str, df: DataFrame, partition_col: str, values: Collection[str]
    ) -> None:
        """Replace the partitions listed in ``values`` with ``df``. Other partitions keep their existing files."""
        retained_folders = [
            folder
            for value, folder in self.partitions(table).items()
            if value not in values
        ]
        folder = self._folder(table)
        df.hint("rebalance", partition_col).write.parquet(
            f"{self.root}/{folder}", partitionBy=partition_col
        )
        names = files.list_names(self.spark, f"{self.root}/{folder}")
        new_folders = [
            f"{folder}/{name}" for name in names if name.startswith(f"{partition_col}=")
        ]
        self.tables[table] = {
            "folders": retained_folders + new_folders,
            "schema": df.drop(partition_col).schema.jsonValue(),
        }

    def report(self, **figures: Any) -> None:
        """Log run metrics and record them in the release. Never pass patient-level data."""
        for name, value in figures.items():
            LOG.info("%s: %s", name, value)
        self.figures.update(figures)

    def publish(self) -> Release:
        """Atomically commit everything written so far as the current release."""
        manifest_json = json.dumps(
            {"figures": self.figures, "tables": self.tables}, default=str
        )
        files.create_text_atomically(
            self.spark, _manifest_path(self.root, self.number), manifest_json
        )
        return Release(self.spark, self.root, self.number, **json.loads(manifest_json))


def _manifest_path(root: str, number: int) -> str:
    return f"{root}/releases/{number:08d}.json"


def open_release(spark: SparkSession, root: str, number: int | None = None) -> Release:
    """Load a release of an output directory by number, defaulting to the latest."""
    root = root.rstrip("/")
    if number is None:
        names = files.list_names(spark, f"{root}/releases")
        number = max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )
    if number == 0:
        return Release(spark, root)
    return Release(
        spark,
        root,
        number,
        **json.loads(files.read_text(spark, _manifest_path(root, number))),
    )


def run_step(
    spark: SparkSession, step: Callable[..., DataFrame], *inputs: Any
) -> DataFrame:
    """Run one job step in isolation, publishing its tables and metrics to a scratch directory."""
    draft = Release(spark, scratch_folder(spark, step.__name__)).draft()
    result = step(draft, *inputs)
    draft.publish()
    return result
