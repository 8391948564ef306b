"""The command line: one subcommand per job. Each prints where its outputs are and what it found."""

from __future__ import annotations

import argparse
import json
import logging
import re
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from wardline.errors import CheckFailed, InputError
from wardline.jobs import (
    discharge_months,
    encounter_store,
    facility_reports,
    intake,
    modelling,
    monthly,
    review,
)
from wardline.jobs.extract_folder import load_extract_folder
from wardline.jobs.facility_export import export_bundles
from wardline.jobs.handover import export_single_file
from wardline.operators.columns import union_by_name
from wardline.plans.reporting.catalog import ReportSettings
from wardline.plans.review.tables import ReviewRules
from wardline.queries import discover_queries
from wardline.session import build_session
from wardline.sources.databases import copy_to_jdbc, register_views
from wardline.sources.encounters import open_extracts
from wardline.sources.releases import Release, open_release
from wardline.sources.tables import (
    SCHEMAS,
    Source,
    is_text_file,
    open_source,
    read_code_lists,
    read_peer_benchmarks,
)
from wardline.streaming import extracts as extract_streams
from wardline.streaming.deliveries import StreamOutput, await_all, read_parquet_stream
from wardline.streaming.infections import track_infection_ratios
from wardline.streaming.submissions import convert_legacy_lines, match_procedures
from wardline.streaming.text_files import TextFileIngestor

EXTRACT_STREAMS = {
    "encounters": extract_streams.track_latest_encounters,
    "diagnoses": extract_streams.load_diagnoses,
    "monthly-totals": extract_streams.track_monthly_totals,
    "monitor": extract_streams.monitor_deliveries,
}

SOURCE_HELP = "a source is a delimited file or folder, a path ending in .parquet, or table:<catalog name>"
EXTRACTS_HELP = (
    "delimited files from oldest to newest, or one table with batch_no and line_id"
)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise InputError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _combine_sources(
    spark: SparkSession,
    sources: Sequence[str],
    read_named_sources: Callable[..., DataFrame],
) -> Source:
    """Return a single unnamed source as is, or read and combine sources given as ``NAME=SOURCE``."""
    if len(sources) == 1 and not re.match(r"\w+=", sources[0]):
        return sources[0]
    return read_named_sources(spark, dict(map(_parse_key_value, sources)))


def _read_numbered_extracts(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.batch_no is None and any(map(is_text_file, args.extracts)):
        raise InputError(
            "files carry no batch number; give that of the first with --batch-no"
        )
    if not any(map(is_text_file, args.extracts)):
        return union_by_name(
            open_extracts(spark, table).rows for table in args.extracts
        )
    return open_extracts(
        spark, args.extracts, first_batch_no=args.batch_no, number_apart=True
    ).rows


def _build_review_rules(args: Namespace) -> ReviewRules:
    return ReviewRules(
        tuple(args.drop_provider), args.missing_charge, not args.fractional_age
    )


def _append(spark: SparkSession, args: Namespace) -> Release:
    """Merge overlapping extracts into one encounter file."""
    return intake.append_extracts(
        spark, args.extracts, args.output, args.key or ["pcn"]
    )


def _convert(spark: SparkSession, args: Namespace) -> Release:
    """Convert a legacy submission into an encounter file."""
    return intake.convert_legacy(
        spark, args.submission, args.output, dict(args.provider)
    )


def _assemble(spark: SparkSession, args: Namespace) -> Release:
    """Assemble discharge, diagnosis and procedure files into an encounter file."""
    return intake.assemble_split(
        spark, args.discharges, args.diagnoses, args.procedures, args.output
    )


def _handover(spark: SparkSession, args: Namespace) -> None:
    """Join the parts of an encounter file into the single file that --output names."""
    print(
        json.dumps(
            {
                "file": args.output,
                **export_single_file(spark, args.intake_output, args.output),
            },
            indent=2,
        )
    )


def _load_folder(spark: SparkSession, args: Namespace) -> Release:
    """Load a folder of many extracts, setting each unreadable one aside."""
    required_columns = args.require or ["pcn"]
    return load_extract_folder(
        spark,
        args.folder,
        args.output,
        args.quarantine,
        required_columns,
        not args.single_lines,
    )


def _review(spark: SparkSession, args: Namespace) -> Release:
    """Profile an encounter file and replace the review tables."""
    inputs = (
        args.extracts,
        _combine_sources(spark, args.code_lookups, read_code_lists),
        args.physicians,
    )
    release = review.run_review(
        spark,
        *inputs,
        args.output,
        args.organization,
        _build_review_rules(args),
        args.strict,
    )
    if args.database:
        register_views(release, review.REVIEW_TABLES, args.database)
    if args.jdbc_url:
        lines = (
            Path(args.jdbc_properties).read_text().splitlines()
            if args.jdbc_properties
            else []
        )
        copy_to_jdbc(
            release,
            review.REVIEW_TABLES,
            args.jdbc_url,
            dict(map(_parse_key_value, filter(None, lines))),
        )
    return release


def _report(spark: SparkSession, args: Namespace) -> Release:
    """Build one period's bundle of dashboard tables for every facility."""
    sources = {name: getattr(args, name) for name in facility_reports.INPUTS}
    sources["code_lookups"] = _combine_sources(
        spark, args.code_lookups, read_code_lists
    )
    sources["peer_benchmarks"] = _combine_sources(
        spark, args.peer_benchmarks, read_peer_benchmarks
    )
    settings = ReportSettings(
        **{field.name: getattr(args, field.name) for field in fields(ReportSettings)}
    )
    roster = open_source(spark, args.roster) if args.roster else None
    return facility_reports.build_bundles(spark, sources, args.output, settings, roster)


def _export(spark: SparkSession, args: Namespace) -> Release:
    """Write every facility's 14 tables of one period as comma-separated files."""
    return export_bundles(spark, args.reports, args.suffix, args.output)


def _monthly(spark: SparkSession, args: Namespace) -> Release:
    """Convert, append and reload the review tables; resumes after a stop."""
    inputs = args.submission, args.extracts
    return monthly.refresh_month(
        spark,
        *inputs,
        args.output,
        args.run_id,
        dict(args.provider),
        _build_review_rules(args),
    )


def _upsert(spark: SparkSession, args: Namespace) -> Release:
    """Apply extracts to a store of current encounters."""
    return encounter_store.upsert_extracts(
        _read_numbered_extracts(spark, args), args.output
    )


def _refresh_months(spark: SparkSession, args: Namespace) -> Release:
    """Apply extracts to a discharge table that is stored by month."""
    return discharge_months.refresh_months(
        _read_numbered_extracts(spark, args), args.output
    )


def _train(spark: SparkSession, args: Namespace) -> Release:
    """Train a mortality or length-of-stay model and score the later encounters."""
    train = (
        modelling.train_mortality if args.model == "mortality" else modelling.train_stay
    )
    return train(open_extracts(spark, args.extracts).rows, args.output, args.score_from)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Process the files that arrive in a folder."""
    output = StreamOutput(spark, args.output, args.interval)
    ingestor = TextFileIngestor(output)

    def read_table_stream(table: str, input_dir: str = args.arrivals) -> DataFrame:
        return (
            ingestor.table(input_dir, table)
            if args.text
            else read_parquet_stream(spark, input_dir, SCHEMAS[table])
        )

    if args.name in EXTRACT_STREAMS:
        read_extracts = (
            ingestor.extracts
            if args.text
            else partial(extract_streams.read_arriving_extracts, spark)
        )
        queries = EXTRACT_STREAMS[args.name](read_extracts(args.arrivals), output)
    elif args.name == "legacy":
        queries = convert_legacy_lines(
            read_table_stream("legacy_records"), output, dict(args.provider)
        )
    elif args.name == "procedures" and args.discharges:
        queries = match_procedures(
            read_table_stream("split_discharges", args.discharges),
            read_table_stream("split_procedures"),
            output,
        )
    elif args.name == "infections" and args.infection_quarter:
        queries = track_infection_ratios(
            read_table_stream("infection_counts"), output, args.infection_quarter
        )
    else:
        raise InputError(
            "the procedures stream needs --discharges, and the infections stream --infection-quarter"
        )
    await_all([*ingestor.queries, *queries])


def _query(spark: SparkSession, args: Namespace) -> Release:
    """Run a ready-made query on a data folder and store its result."""
    query = discover_queries().get(args.name)
    if query is None:
        raise InputError(
            f"there is no query {args.name}; choose from {', '.join(sorted(discover_queries()))}"
        )
    draft = open_release(spark, args.output).draft()
    draft.write(args.name, query(spark, args.data_dir))
    return draft.publish()


def _show(spark: SparkSession, args: Namespace) -> Release:
    """Show the newest release of an output folder."""
    return open_release(spark, args.output)


def _shared_option(*names: str, **kwargs: object) -> argparse.ArgumentParser:
    """Wrap one argument in a parent parser so that subcommands can share it."""
    parent_parser = argparse.ArgumentParser(add_help=False)
    parent_parser.add_argument(*names, **kwargs)
    return parent_parser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    extracts_option = _shared_option("extracts", nargs="+", help=EXTRACTS_HELP)
    batch_options = [
        extracts_option,
        _shared_option(
            "--batch-no", type=int, help="the batch number of the first file"
        ),
    ]
    provider_option = _shared_option(
        "--provider",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="SUBMITTED=STANDARD",
    )
    legacy_options = [_shared_option("submission"), provider_option]
    rule_options = [
        _shared_option(
            "--drop-provider",
            action="append",
            default=[],
            help="leave out this provider number",
        ),
        _shared_option(
            "--missing-charge",
            type=float,
            help="the amount to load for a missing total charge",
        ),
        _shared_option(
            "--fractional-age",
            action="store_true",
            help="do not round ages to whole years",
        ),
    ]
    lookups_option = _shared_option(
        "--code-lookups",
        action="append",
        required=True,
        help="one source, or LIST=SOURCE for each",
    )
    review_options = [
        _shared_option("--physicians", required=True),
        _shared_option("--organization", required=True),
        _shared_option(
            "--strict", action="store_true", help="stop at a malformed date or amount"
        ),
        _shared_option(
            "--database",
            help="also point views in this catalog database at the review tables",
        ),
        _shared_option(
            "--jdbc-url",
            help="also empty and refill the tables of the same names in this database",
        ),
        _shared_option(
            "--jdbc-properties",
            help="a local file of NAME=VALUE lines, such as the user and password",
        ),
    ]
    report_options = [
        *[
            _shared_option(name, required=True)
            for name in (
                "--facility-metrics",
                "--quarterly-metrics",
                "--infection-counts",
            )
        ],
        _shared_option("--hospitals", required=True),
        _shared_option(
            "--peer-benchmarks",
            action="append",
            required=True,
            help="one source, or SHEET=SOURCE for each",
        ),
        _shared_option(
            "--roster", help="the facility names to report on, if not all hospitals"
        ),
        _shared_option("--benchmark", default=ReportSettings.benchmark),
        *[
            _shared_option(name, required=True)
            for name in ("--quarter", "--claims-quarter", "--infection-quarter")
        ],
        *[
            _shared_option(name, required=True)
            for name in ("--spending-year", "--suffix")
        ],
    ]
    train_options = [
        _shared_option("model", choices=["mortality", "stay"]),
        _shared_option(
            "--score-from",
            type=date.fromisoformat,
            required=True,
            help="the first discharge day to score",
        ),
    ]
    stream_options = [
        _shared_option(
            "name", choices=[*EXTRACT_STREAMS, "legacy", "procedures", "infections"]
        ),
        _shared_option("arrivals"),
        _shared_option(
            "--text",
            action="store_true",
            help="read files as hospitals send them instead of Parquet",
        ),
        _shared_option(
            "--interval",
            help="keep running and look for files this often, such as '5 minutes'",
        ),
        _shared_option(
            "--discharges", help="where the discharges for the procedures stream arrive"
        ),
        _shared_option(
            "--infection-quarter",
            help="the last quarter of the infections stream's rolling years",
        ),
    ]
    load_options = [
        _shared_option(
            "folder",
            help="one file or subfolder per extract, with the batch number last in its name",
        ),
        _shared_option(
            "--quarantine",
            required=True,
            help="the folder to which refused extracts are copied",
        ),
        _shared_option(
            "--require",
            action="append",
            help="a column that every header must have; pcn by default",
        ),
        _shared_option(
            "--single-lines",
            action="store_true",
            help="refuse line breaks in values, and split large files",
        ),
    ]
    commands = {
        "append": (
            _append,
            [
                extracts_option,
                _shared_option(
                    "--key", action="append", help="a key column; pcn by default"
                ),
            ],
        ),
        "convert": (_convert, legacy_options),
        "assemble": (
            _assemble,
            [
                _shared_option(name)
                for name in ("discharges", "diagnoses", "procedures")
            ],
        ),
        "handover": (
            _handover,
            [
                _shared_option(
                    "intake_output",
                    help="the output folder of append, convert or assemble",
                )
            ],
        ),
        "load-folder": (_load_folder, load_options),
        "review": (
            _review,
            [extracts_option, lookups_option, *review_options, *rule_options],
        ),
        "report": (_report, [lookups_option, *report_options]),
        "export": (_export, [_shared_option("reports"), _shared_option("suffix")]),
        "monthly": (
            _monthly,
            [
                *legacy_options,
                extracts_option,
                _shared_option("--run-id", required=True),
                *rule_options,
            ],
        ),
        "upsert": (_upsert, batch_options),
        "refresh-months": (_refresh_months, batch_options),
        "train": (_train, [*train_options, extracts_option]),
        "stream": (_stream, [*stream_options, provider_option]),
        "query": (_query, [_shared_option("name"), _shared_option("data_dir")]),
        "show": (_show, []),
    }
    parser = argparse.ArgumentParser(
        prog="wardline", description=__doc__, epilog=SOURCE_HELP
    )
    subparsers = parser.add_subparsers(required=True)
    output_option = _shared_option(
        "--output", required=True, help="the folder in which releases are published"
    )
    for name, (handler, options) in commands.items():
        subparser = subparsers.add_parser(
            name,
            parents=[*options, output_option],
            help=handler.__doc__,
            epilog=SOURCE_HELP,
        )
        subparser.set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wardline").setLevel(logging.INFO)
    try:
        release = args.run(SparkSession.getActiveSession() or build_session(), args)
    except (
        InputError,
        CheckFailed,
        AnalysisException,
        StreamingQueryException,
    ) as error:
        print(f"wardline: {error}", file=sys.stderr)
        return 1
    if release:
        outputs = {name: release.folders(name) for name in release.tables}
        print(
            json.dumps(
                {
                    "release": release.number,
                    "outputs": outputs,
                    "figures": release.figures,
                },
                indent=2,
            )
        )
    return 0
