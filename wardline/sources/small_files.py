"""Readers and writers for large numbers of small CSV files, one per partition key value.

Hadoop's local file system spawns several processes for every file it creates, and the Spark driver
then commits and lists the files serially. To avoid this overhead, tasks open files directly on mounted
file systems. Other file systems use Spark's writer and reader, with the same directory layout.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.sources.delimited import (
    COMMA,
    DIALECT,
    format_delimited_line,
    text_schema,
)
from wardline.sources.files import mounted_path

FILE_NAME = "part-00000.txt"
FILES_PER_TASK = 5_000
RECORDS_PER_BATCH = 10_000


def _folder(keys: Sequence[str]) -> Column:
    return F.concat_ws("/", *[F.concat(F.lit(f"{key}="), key) for key in keys]).alias(
        "folder"
    )


def _write_partition_files(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Write each partition file via an atomic rename, so task retries and speculative execution are safe."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["folder"].to_pylist(), batch["line"].to_pylist())
    )
    staging_name = f".pending-{uuid.uuid4().hex}"
    for folder, lines in groupby(rows, itemgetter(0)):
        os.makedirs(f"{root}/{folder}", exist_ok=True)
        with open(f"{root}/{folder}/{staging_name}", "wb") as file:
            file.writelines(line + b"\n" for _, line in lines)
        os.replace(file.name, f"{root}/{folder}/{FILE_NAME}")
    yield from ()


def write_partitioned_lines(
    lines: DataFrame, keys: Sequence[str], sort_cols: Sequence[str], path: str
) -> None:
    """Write the ``line`` column, sorted by ``sort_cols``, to one file per ``<path>/<key>=<value>/...`` partition.

    ``path`` must not already exist, and key values must be safe to use in directory names.
    """
    sorted_df = lines.repartition(*keys).sortWithinPartitions(*keys, *sort_cols)
    if (root := mounted_path(lines.sparkSession, path)) is None:
        sorted_df.select(*keys, "line").write.partitionBy(*keys).text(path)
        return
    sorted_df = sorted_df.select(_folder(keys), F.col("line").cast("binary"))
    sorted_df.mapInArrow(
        partial(_write_partition_files, root=root), "folder string"
    ).write.format("noop").mode("append").save()


def _records(path: str) -> Iterator[bytes]:
    """Yield a file's records, including the header. Newlines inside quotes do not end a record."""
    with open(path, "rb") as file:
        lines, quote_count = [], 0
        for line in file:
            lines.append(line)
            quote_count += line.count(b'"')
            if quote_count % 2 == 0:
                yield b"".join(lines).removesuffix(b"\n")
                lines = []


def _read_partition_files(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = (
            f"{root}/{folder}/{FILE_NAME}" for folder in batch["folder"].to_pylist()
        )
        indexed_records = (
            (i, record)
            for i, path in enumerate(paths)
            for record in islice(_records(path), 1, None)
        )
        while chunk := list(islice(indexed_records, RECORDS_PER_BATCH)):
            indices, records = zip(*chunk)
            yield batch.take(list(indices)).drop_columns("folder").append_column(
                "line", pa.array(records, pa.string())
            )


def read_partitioned_fields(
    partitions_df: DataFrame, path: str, width: int
) -> DataFrame:
    """Read the partition keys and ``fields`` of each record in the partitions in ``partitions_df``, skipping headers.

    ``width`` is the maximum number of fields in any file. Empty fields are read as null or an empty string.
    """
    spark = partitions_df.sparkSession
    keys = partitions_df.columns
    if (root := mounted_path(spark, path)) is None:
        fields = [f"field_{index}" for index in range(width)]
        reader = spark.read.schema(text_schema([*fields, *keys])).options(**DIALECT)
        return reader.csv(path, multiLine=True, lineSep="\n").select(
            *keys, F.array(*fields).alias("fields")
        )
    num_tasks = max(
        spark.sparkContext.defaultParallelism, partitions_df.count() // FILES_PER_TASK
    )
    folders_df = partitions_df.repartition(num_tasks, *keys).select(
        *keys, _folder(keys)
    )
    lines = folders_df.mapInArrow(
        partial(_read_partition_files, root=root), text_schema([*keys, "line"])
    )
    return lines.select(
        *keys, format_delimited_line(F.col("line"), COMMA).alias("fields")
    )
