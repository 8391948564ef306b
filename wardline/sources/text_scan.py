"""Parse, validate and count records from multiple delimited text files in a single scan.

Headers are read first to determine each file's column positions. A single job then parses all files,
aligns their columns by name and stages the result as Parquet, along with errors that Spark's CSV reader
silently ignores: extra fields and unclosed quotes. Validation and record numbering run against the
staged table, so an invalid file does not fail the scan and the text is not parsed again.
"""

from __future__ import annotations

import csv
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from itertools import accumulate, chain, pairwise, starmap
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wardline.errors import CheckFailed, InputError
from wardline.operators.columns import union_by_name
from wardline.operators.joins import literal_table
from wardline.sources import files
from wardline.sources.delimited import (
    DIALECT,
    PIPE,
    POSITION_COLUMNS,
    QUOTED,
    count_occurrences,
    format_delimited_line,
    text_schema,
    with_file_position,
)
from wardline.sources.files import FileInfo
from wardline.workspace import configured, stage

BAD_HEADER = "bad_header"
BAD_RECORDS = "bad_records"
HEADER_BYTES = 2**16
PARALLEL_READS = 16

# Lineage columns: the source index (0-based), the record number within that source (1-based),
# and the record number across all sources (1-based).
SOURCE = "_source"
RECORD_NO = "_record_no"
OVERALL_NO = "_overall_no"

# The files are already listed, so raise the threshold to avoid a redundant Spark listing job.
_PARTITION_DISCOVERY_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.threshold",
    10_000,
)

# Matches Spark errors for truncated, badly compressed or unparseable files, but not storage failures.
_CORRUPT_FILE_PATTERN = r"(?s)FAILED_READ_FILE.*? file (\S+)\.\s.*(?:Decompressor|BZip2|TextParsingException)"


@dataclass(frozen=True)
class TextSource:
    """A file, directory or glob. ``multiline`` allows line breaks in quoted values but makes files unsplittable."""

    path: str
    separator: str = PIPE
    multiline: bool = False


@dataclass(frozen=True)
class FileValidationFailure:
    """The reason a file failed validation. ``outcome`` is ``BAD_HEADER`` or ``BAD_RECORDS``."""

    file: str
    outcome: str
    reason: str
    error: type[Exception] = field(default=InputError, repr=False)

    def refuse(self) -> None:
        """Raise this failure as an exception."""
        raise self.error(f"{self.file} {self.reason}")


@dataclass(frozen=True)
class TextFile:
    """A file's ``header`` and, once scanned, its record statistics. Counts exclude the header and blank lines."""

    stored: FileInfo
    source: TextSource
    header: tuple[str, ...]
    line_end: str
    lines: int = 0
    records: int = 0
    long_records: int = 0
    short_records: int = 0
    open_quotes: int = 0
    swallowed_lines: int = 0
    most_fields: int = 0
    is_damaged: bool = False

    def fault(
        self, required: Iterable[str], pad_multiline: bool = False
    ) -> FileValidationFailure | None:
        """Return the first validation failure, if any. In multiline mode, short records require ``pad_multiline``."""
        path, width = self.stored.path, len(self.header)
        if missing := [name for name in required if name not in self.header]:
            return FileValidationFailure(
                path, BAD_HEADER, f"lacks the required columns {', '.join(missing)}"
            )
        if self.is_damaged:
            return FileValidationFailure(path, BAD_RECORDS, "cannot be read to its end")
        if self.open_quotes:
            reason = f"has {self.open_quotes} lines with a quoted value that does not end at a separator"
            return FileValidationFailure(
                path,
                BAD_RECORDS,
                f"{reason}; if values hold line breaks, read it as multiline",
            )
        if self.swallowed_lines:
            reason = f"has {self.lines} lines but gave {self.records} rows; look for a stray quote"
            return FileValidationFailure(path, BAD_RECORDS, reason, CheckFailed)
        if self.source.multiline and (
            num_malformed := self.long_records
            + (0 if pad_multiline else self.short_records)
        ):
            return FileValidationFailure(
                path,
                BAD_RECORDS,
                f"has {num_malformed} records that do not have the header's {width} fields",
            )
        if self.long_records:
            return FileValidationFailure(
                path,
                BAD_RECORDS,
                f"has a line of {self.most_fields} fields under a header of {width}",
            )
        return None


def _deduplicate_column_names(names: Sequence[str]) -> tuple[str, ...]:
    """Append the column index to blank and duplicate names (case-insensitive)."""
    counts = Counter(name.lower() for name in names if name)
    return tuple(
        name if counts[name.lower()] == 1 else f"{name or '_c'}{index}"
        for index, name in enumerate(names)
    )


def read_headers(
    spark: SparkSession,
    sources: Sequence[TextSource],
    rename: Callable[[list[str]], list[str]] = list,
) -> list[list[TextFile]]:
    """List each source's files in name order, with ``rename`` applied to their headers. Triggers no Spark job."""

    def read_header(file_info: FileInfo, source: TextSource) -> TextFile:
        prefix = files.read_first_bytes(spark, file_info.path, HEADER_BYTES)
        blank, text = (
            (r"[\r\n]", rf"{QUOTED}|[^\r\n]")
            if source.multiline
            else (r"[\x00- ]*[\r\n]", r"[^\r\n]")
        )
        header_pattern = rf"(?:{blank})*+((?:{text})*+)(\r\n|\r|\n|)"
        line, line_end = re.match(
            header_pattern, prefix.decode("utf-8-sig", "replace")
        ).groups()
        is_complete = bool(line_end) or len(prefix) < HEADER_BYTES
        column_names = (
            next(csv.reader([line], delimiter=source.separator)) if is_complete else []
        )
        return TextFile(
            file_info,
            source,
            _deduplicate_column_names(rename(column_names)),
            line_end or "\n",
        )

    with ThreadPoolExecutor(PARALLEL_READS) as pool:
        listings = pool.map(
            lambda source: files.list_files(spark, source.path), sources
        )
        futures_by_source = [
            [
                pool.submit(read_header, file_info, source)
                for file_info in listing
                if file_info.size
            ]
            for source, listing in zip(sources, listings)
        ]
        return [
            [future.result() for future in futures] for futures in futures_by_source
        ]


def _read_single_line_records(
    spark: SparkSession, paths: list[str], separator: str
) -> DataFrame:
    """Read one record per line, which lets Spark split large files across tasks."""
    line = F.col("value")
    sep_pattern = re.escape(separator)
    lines = with_file_position(
        spark.read.text(paths).filter(
            (F.ascii(line) > ord(" ")) | line.rlike(r"[^\x00- ]")
        )
    )
    unquoted = F.regexp_replace(
        line, rf"(?<![^{sep_pattern}]){QUOTED}(?![^{sep_pattern}])", ""
    )
    has_unclosed_quote = line.contains('"') & unquoted.rlike(rf'(?<![^{sep_pattern}])"')
    records = lines.select(
        *POSITION_COLUMNS,
        format_delimited_line(line, separator).alias("fields"),
        has_unclosed_quote.alias("is_open"),
    )
    return records.selectExpr(
        "*", "size(fields) AS field_count", "1 AS lines", "0 AS swallowed_lines"
    )


def _read_multiline_records(
    spark: SparkSession, paths: list[str], separator: str, width: int, line_end: str
) -> DataFrame:
    """Read multiline CSV, using Spark's corrupt record column to detect field counts other than ``width``."""
    names = [f"field_{index}" for index in range(width)]
    reader = spark.read.schema(text_schema([*names, "uneven"])).options(
        **DIALECT | {"header": False}
    )
    raw_df = reader.csv(
        paths,
        sep=separator,
        multiLine=True,
        lineSep=line_end,
        columnNameOfCorruptRecord="uneven",
    )
    records = with_file_position(raw_df).selectExpr(
        *POSITION_COLUMNS, f"array({', '.join(names)}) AS fields", "uneven"
    )
    corrupt_record = F.btrim("uneven", F.lit("\r\n"))
    # If irregular quoting makes a corrupt record appear to have the expected width, add a field so it is rejected.
    corrupt_width = F.coalesce(
        F.nullif(
            F.size(format_delimited_line(corrupt_record, separator)), F.lit(width)
        ),
        F.lit(width + 1),
    )
    field_count = F.when(corrupt_record.isNull(), width).otherwise(corrupt_width)
    text = F.coalesce(corrupt_record, F.array_join("fields", separator, ""))
    records = records.withColumns(
        {"field_count": field_count, "texts": F.split(text, line_end[-1])}
    )
    # Multiple full-width lines within one record indicate that a stray quote merged them.
    complete_lines = F.size(
        F.filter("texts", lambda line: count_occurrences(line, separator) + 1 >= width)
    )
    merged_lines = F.when(
        F.size("texts") > 1, F.greatest(complete_lines - 1, F.lit(0))
    ).otherwise(0)
    validation_columns = {
        "is_open": F.lit(False),
        "lines": F.size("texts"),
        "swallowed_lines": merged_lines,
    }
    return records.withColumns(validation_columns).drop("uneven", "texts")


def _read_all_records(spark: SparkSession, text_files: Sequence[TextFile]) -> DataFrame:
    """Parse all records, including headers, into ``fields``. Files with the same read options share a reader."""
    paths_by_options = defaultdict(set)
    for file in text_files:
        if file.header and not file.is_damaged:
            multiline_args = (
                (len(file.header), file.line_end) if file.source.multiline else ()
            )
            paths_by_options[file.source.separator, multiline_args].add(
                files.literal_path(file.stored.path)
            )
    with configured(spark, *_PARTITION_DISCOVERY_SETTING):
        return union_by_name(
            (_read_multiline_records if multiline_args else _read_single_line_records)(
                spark, sorted(paths), separator, *multiline_args
            )
            for (separator, multiline_args), paths in (
                paths_by_options or {(PIPE, ()): ()}
            ).items()
        )


def _read_aligned_records(
    spark: SparkSession, text_files: Sequence[TextFile], columns: Sequence[str]
) -> DataFrame:
    """Read records with their ``file_no``, validation metrics and one ``value_<index>`` per requested column."""
    layout_ids = {
        header: index
        for index, header in enumerate(
            dict.fromkeys(file.header for file in text_files)
        )
    }
    file_lookup = [
        (file.stored.uri, file_no, layout_ids[file.header])
        for file_no, file in enumerate(text_files)
    ]
    layouts = [
        (
            layout_id,
            len(header),
            [header.index(name) if name in header else -1 for name in columns],
        )
        for header, layout_id in layout_ids.items()
    ]
    return (
        _read_all_records(spark, text_files)
        .join(
            literal_table(
                spark, file_lookup, file="string", file_no="int", layout="int"
            ),
            "file",
        )
        .join(
            literal_table(
                spark, layouts, layout="int", width="int", places="array<int>"
            ),
            "layout",
        )
        .selectExpr(
            *(
                "file_no",
                "_split",
                "_row",
                "field_count - width AS surplus",
                "is_open",
                "lines",
                "swallowed_lines",
            ),
            *[
                f"nullif(get(fields, places[{index}]), '') AS value_{index}"
                for index in range(len(columns))
            ],
        )
    )


def _stage_readable_files(
    spark: SparkSession, text_files: list[TextFile], columns: Sequence[str]
) -> DataFrame:
    """Stage the aligned records. If a file is corrupt, flag it in ``text_files`` in place and retry without it."""
    while True:
        try:
            return stage(
                _read_aligned_records(spark, text_files, columns), "scanned-text"
            )
        except Py4JJavaError as error:
            match = re.search(_CORRUPT_FILE_PATTERN, str(error))
            path = match and urlsplit(match[1]).path
            corrupt_indices = [
                index
                for index, file in enumerate(text_files)
                if urlsplit(file.stored.uri).path == path
            ]
            if not corrupt_indices:
                raise
            for index in corrupt_indices:
                text_files[index] = replace(text_files[index], is_damaged=True)


def _splits(records: DataFrame) -> dict[int, list[Row]]:
    """Collect each file's per-split statistics in order. The result size is bounded by the number of input splits."""
    split_stats = records.groupBy("file_no", "_split").agg(
        F.count("*").alias("records"),
        F.sum("lines").alias("lines"),
        F.count_if(F.col("surplus") > 0).alias("long_records"),
        F.count_if(F.col("surplus") < 0).alias("short_records"),
        F.count_if("is_open").alias("open_quotes"),
        F.sum("swallowed_lines").alias("swallowed_lines"),
        F.max("surplus").alias("surplus"),
        F.min("_row").alias("first_row"),
        F.min_by("lines", "_row").alias("first_lines"),
    )
    splits_by_file = defaultdict(list)
    for split in sorted(split_stats.collect()):
        splits_by_file[split.file_no].append(split)
    return splits_by_file


def _with_counts(file: TextFile, splits: Sequence[Row]) -> TextFile:
    if not splits:
        if file.header and not file.is_damaged:
            raise CheckFailed(
                f"{file.stored.path} has a header, but the scan found no line in it"
            )
        return file
    count_fields = (
        "records",
        "lines",
        "long_records",
        "short_records",
        "open_quotes",
        "swallowed_lines",
    )
    counts = {name: sum(split[name] for split in splits) for name in count_fields}
    counts["records"] -= 1
    counts["lines"] -= splits[0].first_lines
    return replace(
        file,
        **counts,
        most_fields=len(file.header) + max(split.surplus for split in splits),
    )


class TextScan:
    """A scan of the files returned by ``read_headers``. ``files`` groups them by source, with counts populated."""

    def __init__(
        self,
        spark: SparkSession,
        sources: Sequence[Sequence[TextFile]],
        columns: Sequence[str],
    ) -> None:
        self._columns = columns
        text_files = list(chain.from_iterable(sources))
        self._records = _stage_readable_files(spark, text_files, columns)
        self._splits = _splits(self._records)
        self._file_nos = list(
            starmap(range, pairwise(accumulate(map(len, sources), initial=0)))
        )
        self.files = [
            [_with_counts(text_files[i], self._splits[i]) for i in file_nos]
            for file_nos in self._file_nos
        ]

    def faults(
        self, required: Sequence[str], pad_multiline: bool = False
    ) -> dict[int, FileValidationFailure]:
        """Return one failure per invalid source, prioritizing header failures and breaking ties by file order."""
        failures_by_source = (
            [
                *filter(
                    None, (file.fault(required, pad_multiline) for file in source_files)
                )
            ]
            for source_files in self.files
        )
        return {
            source: min(failures, key=lambda failure: failure.outcome != BAD_HEADER)
            for source, failures in enumerate(failures_by_source)
            if failures
        }

    def rows(self, without: Collection[int] = ()) -> DataFrame:
        """Return records with ``SOURCE``, ``RECORD_NO`` and ``OVERALL_NO``, excluding the sources in ``without``.

        Row IDs are consecutive within a split, so adding cumulative offsets numbers the records without a sort.
        """
        offsets, global_offset = [], 0
        for source in (
            source for source in range(len(self.files)) if source not in without
        ):
            source_offset = 0
            for file_no in self._file_nos[source]:
                for index, split in enumerate(self._splits[file_no]):
                    header_rows = int(index == 0)
                    offsets.append(
                        (
                            file_no,
                            split["_split"],
                            source,
                            split.first_row + header_rows,
                            source_offset,
                            global_offset,
                        )
                    )
                    source_offset += split.records - header_rows
            global_offset += source_offset
        types = {"file_no": "int", "_split": "long", SOURCE: "int"} | dict.fromkeys(
            ["first", "own", "others"], "long"
        )
        joined_df = self._records.join(
            literal_table(self._records.sparkSession, offsets, **types),
            ["file_no", "_split"],
        )
        row_number_exprs = ["_row - first + own + 1", "_row - first + own + others + 1"]
        value_columns = [f"value_{index}" for index in range(len(self._columns))]
        numbered_df = joined_df.filter("_row >= first").selectExpr(
            SOURCE, *row_number_exprs, *value_columns
        )
        return numbered_df.toDF(SOURCE, RECORD_NO, OVERALL_NO, *self._columns)


def scan_and_validate(
    spark: SparkSession,
    sources: Sequence[Sequence[TextFile]],
    columns: Sequence[str],
    required: Sequence[str],
) -> TextScan:
    """Scan the files and raise on any validation failure. Headers are validated before any records are read."""
    for file in chain.from_iterable(sources):
        if failure := file.fault(required):
            failure.refuse()
    scan = TextScan(spark, sources, columns)
    for failure in scan.faults(required).values():
        failure.refuse()
    return scan


def read_delimited(
    spark: SparkSession, path: str, separator: str = PIPE, multiline: bool = False
) -> DataFrame:
    """Read a delimited file, or a directory of files with the same columns in any order, using the header names.

    Extra fields and unclosed quotes raise an error. Every other non-blank line becomes one row,
    padded with nulls if it is short. With ``multiline``, every record must have all its fields.
    """
    (text_files,) = read_headers(spark, [TextSource(path, separator, multiline)])
    columns = list(dict.fromkeys(name for file in text_files for name in file.header))
    if not columns:
        raise InputError(f"{path} has no header")
    return (
        scan_and_validate(spark, [text_files], columns, columns)
        .rows()
        .drop(SOURCE, RECORD_NO, OVERALL_NO)
    )
