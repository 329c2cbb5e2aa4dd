"""Run any job or report from the command line.

Each command's options are generated from its function signature, so the two stay in sync.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from typing import get_args

from pyspark.sql import SparkSession

from fieldtally import queries
from fieldtally.config import ALL_KPIS, Kpi
from fieldtally.operators.kpi_rows import Slice
from fieldtally.plans.kpi.store import kpi_table
from fieldtally.plans.quality.ingest import get_ledger_tables
from fieldtally.session import build_session
from fieldtally.sources.database import Database
from fieldtally.sources.delimited import read_lines, read_numbered_lines
from fieldtally.sources.scratch import scratch_scope
from fieldtally.sources.tables import OverlaySource, Source
from fieldtally.streaming.feeds import Feed


def _read_json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _load_database_config(path: str) -> Database:
    return Database(**_read_json_file(path))


def _parse_kpi(name: str) -> Kpi:
    for kpi in ALL_KPIS:
        if name in (kpi.key, kpi.label):
            return kpi
    raise argparse.ArgumentTypeError(f"choose from {ALL_KPIS}")


def _parse_slice(text: str) -> Slice:
    category, series, kpi_name, kpi_mon = text.split(",")
    return Slice(category, series, kpi_name, int(kpi_mon))


# ``add_argument`` options, looked up by parameter name with a fallback to the parameter type.
_ARG_OPTIONS_BY_NAME = {
    "channels": {"nargs": "+"},
    "database": {"type": _load_database_config, "metavar": "JSON_FILE"},
    "feed": {"type": lambda text: Feed(**json.loads(text)), "metavar": "JSON"},
    "kpis": {"type": _parse_kpi, "nargs": "+", "metavar": "KPI"},
    "periods": {"type": int, "nargs": "+", "metavar": "PERIOD"},
    "rules": {"type": _read_json_file, "metavar": "JSON_FILE"},
    "slices": {
        "type": _parse_slice,
        "nargs": "+",
        "metavar": "CATEGORY,SERIES,KPI,PERIOD",
    },
}
_ARG_OPTIONS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"},
    float: {"type": float},
    int: {"type": int},
    str: {},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fieldtally", description=__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in queries.JOBS_BY_NAME.items():
        job_doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        _add_source_options(subparser)
        _add_job_options(subparser, job)
        subparser.add_argument("--output", help="new Parquet folder for the result")
        subparser.add_argument(
            "--show", type=int, metavar="ROWS", help="print so many rows"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    job = queries.JOBS_BY_NAME[args.command]
    job_kwargs = {
        name: getattr(args, name) for name in _get_job_parameters(job) if name in args
    }
    if "run_time" in _get_job_parameters(job):
        job_kwargs.setdefault("run_time", datetime.now())

    spark = build_session()
    with scratch_scope(spark):
        result_df = job(spark, _source(spark, args), **job_kwargs)
        if args.output:
            result_df.write.parquet(args.output)
        if args.show or not (args.output or "target" in job_kwargs):
            result_df.show(args.show or 20, truncate=False)


def _add_source_options(parser: argparse.ArgumentParser) -> None:
    inputs = parser.add_argument_group("inputs")
    source_group = inputs.add_mutually_exclusive_group()
    source_group.add_argument("--source", help="folder that holds <table>.parquet")
    source_group.add_argument(
        "--source-database",
        dest="source",
        type=_load_database_config,
        metavar="JSON_FILE",
        help="file with the JDBC url and properties of a database that holds the tables",
    )
    inputs.add_argument(
        "--kpi-table", help="KPI table written by these jobs, read as kpi_store"
    )
    inputs.add_argument(
        "--ledger", help="target of premium_entry_ingest, read as premium_entries"
    )
    inputs.add_argument("--log", help="text files of the access log, read as visit_log")
    inputs.add_argument(
        "--catalog", help="text file of the catalogue, read as report_catalog"
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in _get_job_parameters(job).items():
        param_types = get_args(parameter.annotation) or [parameter.annotation]
        options = _ARG_OPTIONS_BY_NAME.get(name) or _ARG_OPTIONS_BY_TYPE[param_types[0]]
        default = "now" if name == "run_time" else parameter.default
        flag = "--" + name.replace("_", "-")
        parser.add_argument(
            flag, default=argparse.SUPPRESS, help=f"default: {default}", **options
        )


def _get_job_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    """Return the job's parameters, excluding the leading session and source."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _source(spark: SparkSession, args: argparse.Namespace) -> Source:
    tables = {}
    if args.kpi_table:
        tables["kpi_store"] = kpi_table(spark, args.kpi_table).read_existing()
    if args.ledger:
        accepted_table, _ = get_ledger_tables(spark, args.ledger)
        tables["premium_entries"] = accepted_table.read_existing()
    if args.log:
        tables["visit_log"] = read_lines(spark, args.log)
    if args.catalog:
        tables["report_catalog"] = read_numbered_lines(spark, args.catalog)
    if args.source is None:
        return tables
    return OverlaySource(args.source, tables) if tables else args.source
