"""Build, check, publish and analyse payrolls."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from paygrain import catalogue
from paygrain.errors import PayrollError
from paygrain.operators.staging import checkpoint, drop_all_staged_tables
from paygrain.plans import bronze, drop_folder, refresh, reports
from paygrain.plans.manifest import DatasetInfo
from paygrain.plans.publishing import Publisher
from paygrain.plans.versions import Versions
from paygrain.quality import gate
from paygrain.session import cluster_session, local_session
from paygrain.sources import files
from paygrain.sources.tables import read_listing
from paygrain.sources.warehouse import Warehouse

MAX_DISPLAY_ROWS = 25


def _show(result: DataFrame) -> None:
    result.show(MAX_DISPLAY_ROWS, truncate=60)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build bronze, silver, gold and the upload bundle from one payroll CSV."""
    options = (
        "strict",
        "resume",
        "start_at",
        "info",
        "database",
        "single_file",
        "set_aside_faulty",
    )
    _show(
        refresh.full_refresh(
            spark,
            args.source,
            args.build,
            **{name: getattr(args, name) for name in options},
        )
    )


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run every check on a build, its source and its bundle; fail if it may not be published."""
    report = checkpoint(
        refresh.check_build(spark, args.source, args.build, args.expected_employees)
    )
    _show(report)
    gate.verdict(report).enforce()


def _release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check a finished build, and keep its bundle as the next noted version only if it passes."""
    attempt = Versions(spark, args.versions).publish(
        args.source, args.build, args.note, args.expected_employees
    )
    attempt.verdict.enforce()
    print(f"version {attempt.version.number} is in {attempt.version.upload}")


def _explore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the tables, common roles and summary statistics of a build."""
    exploration = reports.explore_warehouse(Warehouse(spark, args.build))
    print("tables:", ", ".join(exploration.tables))
    for part in (
        exploration.overview,
        exploration.combinations,
        exploration.statistics,
    ):
        _show(part)


def _analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the data of the published charts from a folder of CSV exports, and show the findings."""
    reports.analyse_exports(spark, args.exports, args.output).show(vertical=True)


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land a folder of the districts' CSV files as Parquet, and show the refused files."""
    bronze.ingest_folder(spark, args.source, args.output).refused.show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build gold from a folder tree of the districts' files and their Parquet delivery log, leaving names out."""
    log = spark.read.parquet(files.require_path(spark, args.log, "the delivery log"))
    _show(
        drop_folder.build_from_drop_folder(spark, args.source, log, args.output)
        .groupBy("status")
        .count()
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the listing's releases that pass their checks, and count those held back."""
    report = Publisher(spark, args.output, args.info).publish(
        read_listing(spark, args.data), args.note
    )
    _show(
        report.groupBy("published", "failed_checks")
        .count()
        .orderBy("count", ascending=False)
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the listed queries on a data folder."""
    query = catalogue.queries().get(args.query)
    if query is None:
        raise PayrollError(f"there is no query {args.query!r}; see 'paygrain list'")
    options = {
        name: value for name in ("output", "every") if (value := getattr(args, name))
    }
    if unknown := [
        name for name in options if name not in inspect.signature(query).parameters
    ]:
        raise PayrollError(f"{args.query} does not take --{unknown[0]}")
    result = query(spark, args.data, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        _show(result)


def _dataset_info(path: str) -> DatasetInfo:
    try:
        return DatasetInfo(**json.loads(Path(path).read_text()))
    except (OSError, ValueError, TypeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="paygrain", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of under spark-submit",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the queries that 'run' knows.")

    def command(action, *positionals: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        sub.set_defaults(action=action)
        for name in positionals:
            sub.add_argument(name)
        return sub

    info = {
        "type": _dataset_info,
        "default": DatasetInfo(),
        "help": "JSON file with title, licence, provenance, ...",
    }
    build = command(_refresh, "source", "build")
    build.add_argument(
        "--strict",
        action="store_true",
        help="stop at malformed pay instead of setting it aside",
    )
    build.add_argument(
        "--resume",
        action="store_true",
        help="skip the layers that a stopped run finished",
    )
    build.add_argument(
        "--start-at", choices=refresh.LAYERS, help="rebuild from this layer on"
    )
    build.add_argument("--database", help="catalog database for the tables")
    build.add_argument(
        "--single-file", action="store_true", help="make each export one plain CSV file"
    )
    build.add_argument(
        "--set-aside-faulty",
        action="store_true",
        help="leave out every row that would fail a check",
    )
    build.add_argument("--info", **info)
    command(_check, "source", "build").add_argument("--expected-employees", type=int)
    release = command(_release, "source", "build", "versions")
    release.add_argument("--note", required=True, help="what changed in this version")
    release.add_argument("--expected-employees", type=int)
    command(_explore, "build")
    command(_analyse, "exports", "output")
    command(_land, "source", "output")
    command(_ingest, "source", "log", "output")
    publish = command(_publish, "data", "output")
    publish.add_argument("--note", required=True, help="what changed in this version")
    publish.add_argument("--info", **info)
    run = command(_run, "query", "data")
    run.add_argument(
        "--save",
        help="a new Parquet folder for the whole result; otherwise its first rows are shown",
    )
    run.add_argument("--output", help="where a job that writes keeps its data")
    run.add_argument(
        "--every", help="keep a stream running at this interval, such as '5 minutes'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a job refuses to go on or a check fails."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in catalogue.queries().items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(message)s")
    logging.getLogger("paygrain").setLevel(logging.INFO)
    spark = local_session(args.local) if args.local else cluster_session()
    try:
        args.action(spark, args)
    except PayrollError as error:
        print(f"paygrain: {error}", file=sys.stderr)
        return 1
    finally:
        drop_all_staged_tables(spark)
    return 0
