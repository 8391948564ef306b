"""Streaming ingestion of hospital text files, which have no batch or line numbers.

Each micro-batch uses the same scan as the batch jobs to align columns by header and to validate and
number records. The result is landed exactly once as Parquet for downstream streams to read.
Invalid files are copied to the output's ``refused`` directory with the rejection reason, and the stream
continues. Each file name is processed only once, so resubmit a corrected file under a new name.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardline.layout import ENCOUNTER_KEY, FLAT_COLUMNS
from wardline.operators.records import to_records
from wardline.sources import files
from wardline.sources.encounters import LINEAGE_COLUMNS
from wardline.sources.legacy import read_legacy_files
from wardline.sources.quarantine import set_aside
from wardline.sources.tables import (
    SCHEMAS,
    required_columns,
    standard_names,
    text_source,
    with_declared_types,
)
from wardline.sources.text_scan import RECORD_NO, SOURCE, TextScan, read_headers
from wardline.streaming.deliveries import StreamOutput, await_all, read_parquet_stream

LOG = logging.getLogger(__name__)

LINES_PER_FILE = 10**10
FILES_PER_DELIVERY = 1_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


@dataclass(frozen=True)
class _FileBatch:
    """Files ordered by modification time (``times``, in microseconds). File numbers continue across micro-batches."""

    paths: Sequence[str]
    times: Sequence[int]
    first_file_no: int

    def file_no(self) -> Column:
        return F.col(SOURCE) + self.first_file_no

    def arrival(self) -> Column:
        return F.timestamp_micros(F.lit(list(self.times))[F.col(SOURCE)]).cast(
            "timestamp_ntz"
        )


@dataclass(frozen=True)
class TextFileIngestor:
    """Ingests text files as Parquet under the output root. Await its ``queries`` along with the downstream queries."""

    output: StreamOutput
    queries: list[StreamingQuery] = field(default_factory=list)

    def table(self, input_dir: str, table: str) -> DataFrame:
        """Stream text files for a table declared in ``SCHEMAS``; ``legacy_records`` is read as headerless lines."""

        def read_batch(batch: _FileBatch) -> DataFrame:
            if table == "legacy_records":
                lines = read_legacy_files(self.output.spark, batch.paths)
                return lines.withColumn(
                    "line_id", F.col("line_id") + batch.first_file_no * LINES_PER_FILE
                )
            valid_df = self._readable_rows(
                batch, table, SCHEMAS[table].names, required_columns(table)
            )
            return with_declared_types(valid_df.select(*SCHEMAS[table].names), table)

        return self._land(input_dir, table, SCHEMAS[table], read_batch)

    def extracts(self, input_dir: str) -> DataFrame:
        """Stream records from standard extracts, assigning each file a ``batch_no`` in modification time order."""
        spark = self.output.spark
        schema = to_records(
            spark.createDataFrame([], SCHEMAS["encounter_extracts"]), LINEAGE_COLUMNS
        ).schema

        def read_batch(batch: _FileBatch) -> DataFrame:
            valid_df = self._readable_rows(
                batch, "encounter_extracts", FLAT_COLUMNS, ENCOUNTER_KEY
            )
            line_id = batch.file_no() * LINES_PER_FILE + F.col(RECORD_NO)
            lineage = {
                "line_id": line_id,
                "batch_no": batch.file_no(),
                "received_at": batch.arrival(),
            }
            return to_records(valid_df.withColumns(lineage), LINEAGE_COLUMNS)

        return self._land(input_dir, "encounter_extracts", schema, read_batch)

    def _readable_rows(
        self,
        batch: _FileBatch,
        table: str,
        columns: Sequence[str],
        required: Sequence[str],
    ) -> DataFrame:
        spark = self.output.spark
        scan = TextScan(
            spark,
            read_headers(spark, list(map(text_source, batch.paths)), standard_names),
            columns,
        )
        failures = scan.faults(required)
        for source, failure in failures.items():
            source_files = [file.stored for file in scan.files[source]]
            file_name = failure.file.rpartition("/")[2]
            quarantine_path = set_aside(
                spark,
                f"{self.output.root}/refused/{table}",
                file_name,
                source_files,
                failure,
            )
            LOG.warning(
                "%s %s; it is kept in %s", failure.file, failure.reason, quarantine_path
            )
        return scan.rows(without=failures)

    def _land(
        self,
        input_dir: str,
        table: str,
        schema: StructType,
        read_batch: Callable[[_FileBatch], DataFrame],
    ) -> DataFrame:
        spark = self.output.spark
        landing_dir = f"{self.output.root}/landed/{table}"

        def process_batch(listing_df: DataFrame, batch_id: int) -> None:
            if new_files := sorted(
                listing_df.select(F.unix_micros("modificationTime"), "path").collect()
            ):
                # Landing directories are named file-<batch_id + 1>-<last file number>.
                name_parts = [
                    entry.split("-")
                    for entry in files.list_names(spark, landing_dir)
                    if entry.startswith("file-")
                ]
                last_file_no = max(
                    (
                        int(parts[-1])
                        for parts in name_parts
                        if int(parts[1]) <= batch_id
                    ),
                    default=0,
                )
                modification_times, paths = zip(*new_files)
                batch = _FileBatch(
                    list(map(files.literal_path, paths)),
                    modification_times,
                    last_file_no + 1,
                )
                target_dir = (
                    f"{landing_dir}/file-{batch_id + 1}-{last_file_no + len(paths)}"
                )
                files.create_folder_atomically(
                    spark,
                    target_dir,
                    lambda temp_dir: read_batch(batch).write.parquet(temp_dir),
                )

        reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        listing_stream = (
            reader.option("maxFilesPerTrigger", FILES_PER_DELIVERY)
            .load(input_dir)
            .drop("content")
        )
        query = (
            self.output.writer(listing_stream, f"landed-{table}")
            .foreachBatch(process_batch)
            .start()
        )
        if self.output.interval:
            self.queries.append(query)
        else:
            await_all([query])
        return read_parquet_stream(spark, f"{landing_dir}/file-*", schema)
