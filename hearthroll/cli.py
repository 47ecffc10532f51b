"""Run the reporting jobs from a scheduler or a shell."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from hearthroll.config import ReportConfig
from hearthroll.errors import InputError
from hearthroll.plans.agencies import (
    deliver_workbooks,
    publish_agency_reports,
    report_from_workbooks,
)
from hearthroll.plans.backfill import backfill
from hearthroll.plans.daily import publish_csv_tabs, publish_site_reports
from hearthroll.plans.enrollment_state import update_enrollment_state
from hearthroll.plans.extract import MIN_CLIENTS, publish_extract
from hearthroll.plans.retention import purge_departed
from hearthroll.queries.index import all_queries
from hearthroll.session import build_session
from hearthroll.sinks.publication import publish
from hearthroll.sources.edited_files import EDITED_TABLES, read_edited_file
from hearthroll.sources.files import DROP_FOLDERS, read_drop_folders
from hearthroll.sources.tables import TABLE_FIELDS, Tables
from hearthroll.streaming.inputs import LiveFolders
from hearthroll.streaming.intake import LISTING_INTERVAL_SECONDS, FolderIntake
from hearthroll.streaming.reports import read_stored_report_date


def _merge_state(tables: Tables, output_dir: str, _: ReportConfig) -> None:
    """Merge the archive's new exports into the table of every enrollment's latest known state."""
    update_enrollment_state(tables.archive, output_dir)


TABLE_JOBS = {
    "daily": publish_site_reports,
    "csv": publish_csv_tabs,
    "backfill": backfill,
    "state": _merge_state,
}
DROP_JOBS = {"agencies": publish_agency_reports, "workbooks": deliver_workbooks}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On invalid input, exit with the error message and a non-zero status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.run(options)
    except InputError as error:
        raise SystemExit(f"hearthroll: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--input", help="folder of the input tables")
    common.add_argument(
        "--date",
        type=date.fromisoformat,
        help="report date (default: today, or a stream's own)",
    )
    common.add_argument(
        "--mask-derived",
        action="store_true",
        help="let rules blank legal aid and housed status too",
    )

    parser = argparse.ArgumentParser(prog="hearthroll", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in (TABLE_JOBS | DROP_JOBS).items():
        command = commands.add_parser(
            name, parents=[common], help=_get_doc_summary(job)
        )
        command.set_defaults(run=_run_job, job=job, drops=None, file=[], name=None)
        command.add_argument("--output", required=True, help="folder to publish to")
        command.add_argument(
            "--table",
            type=_parse_table_path,
            action="append",
            default=[],
            metavar="TABLE=PATH",
        )
        if name in DROP_JOBS:
            command.add_argument(
                "--drops", help="folder of real files, <drop>/<folder>/<file>"
            )
            command.add_argument(
                "--file",
                type=_parse_explicit_file,
                action="append",
                metavar="DROP/FOLDER=PATH",
            )
            command.add_argument("--name", help="name of the output")

    report = commands.add_parser(
        "report", parents=[common], help="Turn two exports into the report workbook."
    )
    report.set_defaults(run=_run_report)
    report.add_argument("enrollments", help="the enrollment workbook")
    report.add_argument("referrals", help="the referral workbook")
    report.add_argument(
        "--output", default=".", help="folder to write to (default: the current one)"
    )
    report.add_argument(
        "--name", help="name of the file (default: one with the report date)"
    )

    purge = commands.add_parser(
        "purge",
        parents=[common],
        help="Take departed clients out of the stored history.",
    )
    purge.set_defaults(run=_run_purge)
    purge.add_argument(
        "--cutoff",
        required=True,
        type=date.fromisoformat,
        help="clients not seen from this day on go",
    )
    purge.add_argument("--output", required=True, help="folder of the store")

    extract = commands.add_parser(
        "extract", parents=[common], help="Publish the report for outside analysts."
    )
    extract.set_defaults(run=_run_extract)
    extract.add_argument(
        "--secret-file",
        required=True,
        type=Path,
        help="file whose bytes key the client tokens",
    )
    extract.add_argument(
        "--min-clients",
        type=int,
        default=MIN_CLIENTS,
        help="fewest clients that may share traits",
    )
    extract.add_argument("--output", required=True, help="folder to publish to")

    intake = commands.add_parser(
        "intake", help="Keep decoding the workbooks that land in the agencies' folders."
    )
    intake.set_defaults(run=_run_intake)
    intake.add_argument(
        "--drops", required=True, help="folder of real files, <drop>/<folder>/<file>"
    )
    intake.add_argument(
        "--every",
        type=float,
        default=LISTING_INTERVAL_SECONDS,
        help="seconds between listings",
    )
    intake.add_argument(
        "--output", required=True, help="folder of the job's output and checkpoint"
    )

    stream_names = [
        name
        for name, query in all_queries().items()
        if _accepts_parameter(query, "live")
    ]
    stream = commands.add_parser(
        "stream",
        parents=[common],
        help="Bring a streaming job up to date with its input.",
    )
    stream.set_defaults(run=_run_stream)
    stream.add_argument(
        "name", choices=stream_names, metavar="NAME", help=", ".join(stream_names)
    )
    stream.add_argument(
        "--landing",
        required=True,
        help="folder with a subfolder of arriving files per table",
    )
    stream.add_argument(
        "--output", required=True, help="folder of the job's output and checkpoint"
    )

    query = commands.add_parser(
        "query",
        parents=[common],
        help="Show or publish the result of a ready-made query.",
    )
    query.set_defaults(run=_run_query)
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument(
        "--output",
        help="folder to publish the whole result to; without it the first rows are shown",
    )
    commands.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=_list_queries
    )
    return parser


def _parse_table_path(text: str) -> tuple[str, str | None]:
    table, _, path = text.partition("=")
    if table not in TABLE_FIELDS:
        raise argparse.ArgumentTypeError(
            f"TABLE must be one of {', '.join(TABLE_FIELDS)}"
        )
    return table, path or None


def _parse_explicit_file(text: str) -> tuple[tuple[int, str], str]:
    folder_key, _, path = text.partition("=")
    drop_id, _, folder = folder_key.partition("/")
    if folder not in DROP_FOLDERS or not path:
        raise argparse.ArgumentTypeError(
            f"expected DROP/FOLDER=PATH, with FOLDER one of {', '.join(DROP_FOLDERS)}"
        )
    return (int(drop_id), folder), path


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).partition("\n")[0].replace("`", "")


def _config(options: argparse.Namespace) -> ReportConfig:
    return ReportConfig(
        report_date=options.date or date.today(), mask_derived=options.mask_derived
    )


def _run_job(options: argparse.Namespace) -> None:
    spark = build_session()
    table_sources = dict(options.table)
    for table, path in options.table:
        if table in EDITED_TABLES and path and path.endswith((".xlsx", ".csv")):
            table_sources[table] = read_edited_file(spark, table, path)
    if options.drops:
        table_sources["export_files"] = read_drop_folders(spark, options.drops)
    overrides = {"explicit_files": dict(options.file), "output_name": options.name}
    job_kwargs = {name: value for name, value in overrides.items() if value}
    options.job(
        Tables(spark, options.input, **table_sources),
        options.output,
        _config(options),
        **job_kwargs,
    )


def _run_report(options: argparse.Namespace) -> None:
    paths = (options.enrollments, options.referrals, options.output)
    print(
        report_from_workbooks(build_session(), *paths, _config(options), options.name)
    )


def _run_purge(options: argparse.Namespace) -> None:
    purge_departed(
        Tables(build_session(), options.input), options.output, options.cutoff
    ).read("removed").show()


def _run_extract(options: argparse.Namespace) -> None:
    tables = Tables(build_session(), options.input)
    secret = options.secret_file.read_bytes()
    print(
        publish_extract(
            tables, options.output, _config(options), secret, options.min_clients
        ).path("extract")
    )


def _run_intake(options: argparse.Namespace) -> None:
    job = FolderIntake(build_session(), options.drops, options.output, options.every)
    job.start(processingTime=f"{options.every} seconds").awaitTermination()


def _accepts_parameter(func: Callable, param_name: str) -> bool:
    return param_name in inspect.signature(func).parameters


def _call_query(options: argparse.Namespace, **kwargs: object) -> DataFrame:
    query = all_queries()[options.name]
    if _accepts_parameter(query, "config"):
        kwargs["config"] = _config(options)
    return query(build_session(), options.input, **kwargs)


def _run_stream(options: argparse.Namespace) -> None:
    options.date = options.date or read_stored_report_date(
        build_session(), options.output
    )
    _call_query(options, live=LiveFolders(options.landing, options.output))


def _run_query(options: argparse.Namespace) -> None:
    result = _call_query(options)
    if options.output:
        print(publish(options.output, result=result).path("result"))
    else:
        result.show(truncate=40)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name}: {_get_doc_summary(query)}")
