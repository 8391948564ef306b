"""Export an encounter file as a single file with one header, for systems that cannot read a directory of part files.

Spark writes the lines of each part in parallel, without a shuffle. The parts are then concatenated by the
file system, or streamed into one file if it does not support that. No step holds the whole file in memory.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from wardline.errors import InputError
from wardline.functions.values import or_default
from wardline.jobs.intake import ENCOUNTER_FILE
from wardline.layout import FLAT_COLUMNS
from wardline.operators.checks import reconcile_counts
from wardline.operators.joins import literal_table
from wardline.operators.ordering import cumulative_frame
from wardline.sources import delimited, files
from wardline.sources.delimited import PIPE, count_occurrences
from wardline.sources.releases import open_release
from wardline.workspace import stage

LOG = logging.getLogger(__name__)

HEADER = PIPE.join(FLAT_COLUMNS).upper()


def _read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(files.literal_path(path), lineSep="\n")


def _write_parts(
    spark: SparkSession, input_dir: str, output_dir: str
) -> dict[str, int]:
    """Write records partitioned by source part file; return counts of ``records`` and embedded newlines (``breaks``)."""
    flat_df = delimited.read_delimited_output(
        spark, input_dir, delimited.text_schema(FLAT_COLUMNS)
    )
    position_columns = [
        F.col("_metadata.file_name").alias("part"),
        F.monotonically_increasing_id().alias("row"),
    ]
    lines = flat_df.select(
        *position_columns, delimited.delimited_line(FLAT_COLUMNS).alias("line")
    )
    observation = Observation()
    newline_count = or_default(F.sum(count_occurrences(F.col("line"), "\n")), 0)
    lines = lines.observe(
        observation, F.count("*").alias("records"), newline_count.alias("breaks")
    )
    sorted_lines = lines.sortWithinPartitions("part", "row").drop("row")
    sorted_lines.write.partitionBy("part").text(
        output_dir, compression="none", lineSep="\n"
    )
    return observation.get


def export_single_file(
    spark: SparkSession, intake_output: str, path: str
) -> dict[str, int]:
    """Export the latest appended, converted or assembled encounter file to ``path``; return record and line counts.

    The file is UTF-8 with an upper-case header and preserves part order. A field is quoted if and only if
    it contains a delimiter, quote or line break. The file is renamed to ``path`` only after its line count is
    verified. Any existing file at that path is then archived under ``_replaced`` in the same directory.
    """
    release = open_release(spark, intake_output)
    if ENCOUNTER_FILE not in release.tables:
        raise InputError(f"{intake_output} has no encounter file")
    with files.work_folder_beside(spark, path) as temp_dir:
        write_metrics = _write_parts(
            spark, release.path(ENCOUNTER_FILE), f"{temp_dir}/pieces"
        )
        files.create_text_atomically(spark, f"{temp_dir}/header", f"{HEADER}\n")
        part_files = files.list_files(spark, files.literal_path(f"{temp_dir}/pieces"))
        files.join_files(
            spark,
            [f"{temp_dir}/header", *(part_file.path for part_file in part_files)],
            f"{temp_dir}/joined",
        )

        expected_records = release.figures.get("rows_written", write_metrics["records"])
        counts = {
            "records": write_metrics["records"],
            "lines": _read_text_lines(spark, f"{temp_dir}/joined").count(),
        }
        reconcile_counts(
            counts,
            {
                "records": expected_records,
                "lines": 1 + expected_records + write_metrics["breaks"],
            },
        )
        files.commit_file(spark, f"{temp_dir}/joined", path)
    LOG.info("handed over %s: %s", path, counts)
    return counts


def read_single_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the file in parallel and return each record's ``record_no`` and ``record_text``; the header is record 0.

    A line starts a record if an even number of quotes precedes it. Each input split counts record starts
    for both quote parities, and the preceding splits determine which one applies.
    """
    lines = delimited.with_file_position(_read_text_lines(spark, path)).withColumn(
        "quotes", count_occurrences(F.col("value"), '"')
    )
    split_window = cumulative_frame(Window.partitionBy("_split").orderBy("_row"))
    lines = lines.drop("file").withColumn(
        "parity", (F.sum("quotes").over(split_window) - F.col("quotes")) % 2
    )
    running_starts = F.array(
        *[F.count_if(F.col("parity") == parity).over(split_window) for parity in (0, 1)]
    )
    lines = stage(lines.withColumn("starts", running_starts), "handed-over-lines")

    split_offsets, parity, record_offset = [], 0, 0
    for split_id, quote_count, start_counts in sorted(
        lines.groupBy("_split").agg(F.sum("quotes"), F.max("starts")).collect()
    ):
        split_offsets.append((split_id, parity, record_offset))
        parity, record_offset = (
            parity + quote_count
        ) % 2, record_offset + start_counts[parity]
    lines = lines.join(
        literal_table(
            spark, split_offsets, _split="long", carried="int", earlier="long"
        ),
        "_split",
    )
    lines = lines.withColumn("record_no", F.expr("earlier + starts[carried] - 1"))

    is_single_line = F.expr("parity = carried AND quotes % 2 = 0")
    multiline_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("_split", "_row", "value"))).value, "\n"
    )
    multiline_records = (
        lines.filter(~is_single_line).groupBy("record_no").agg(multiline_text)
    )
    return (
        lines.filter(is_single_line)
        .select("record_no", F.col("value").alias("record_text"))
        .union(multiline_records)
    )
