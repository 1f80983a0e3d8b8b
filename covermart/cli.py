"""The command line: run the jobs and the named queries on a folder of sources."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from covermart.functions.identifiers import normalize_number
from covermart.jobs import monthly
from covermart.period import DEFAULT_PERIOD, HORIZON_YEARS, Period
from covermart.protection.tokens import Tokenizer
from covermart.registry import QUERIES
from covermart.session import build_session
from covermart.sources.catalog import Sources
from covermart.sources.feature_table import FeatureTable

Command = Callable[[SparkSession, argparse.Namespace], None]


def load_history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the months of the history source to the feature table."""
    monthly.load_history(
        _build_sources(spark, options), FeatureTable(spark, options.target)
    )


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build one month and publish it to the feature table."""
    monthly.run_month(
        _build_sources(spark, options),
        _resolve_period(options),
        FeatureTable(spark, options.target),
    )


def backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build and publish consecutive month ends, skipping those that are finished."""
    sources = _build_sources(spark, options)
    table = FeatureTable(spark, options.target)
    monthly.backfill(
        sources,
        options.first,
        options.last,
        table,
        options.horizon_years,
        options.rebuild,
    )


def restate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild a month after late feed rows have arrived, and report the values that changed."""
    sources = _build_sources(spark, options)
    table = FeatureTable(spark, options.target)
    changes = monthly.restate_month(
        sources, _resolve_period(options), table, options.report
    )
    changes.groupBy("feature").count().orderBy("count", ascending=False).show(
        truncate=False
    )


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query; write its result to a new folder, or show the first rows."""
    function = QUERIES[options.name]
    dated = options.as_of or options.horizon
    arguments = {
        "period": _resolve_period(options) if dated else None,
        "target": options.target,
    }
    given = {
        name: value for name, value in arguments.items() if value is not None
    } | dict(options.set)
    accepted = inspect.signature(function).parameters.keys()
    if refused := given.keys() - accepted:
        raise ValueError(f"{options.name} takes no {' or '.join(sorted(refused))}")
    if "tables" in accepted:
        result: DataFrame = function(spark, _build_sources(spark, options), **given)
    elif options.format == "parquet" and not options.secret_file:
        result = function(spark, options.sources, **given)
    else:
        raise ValueError(
            f"{options.name} watches a folder of Parquet files, and takes no format or secret"
        )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def tokens(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy a Parquet table with one column protected, recovered, or normalised while protected."""
    tokenizer = _build_tokenizer(spark, options)
    actions = {
        "protect": tokenizer.protect,
        "unprotect": tokenizer.unprotect,
        "normalize": lambda rows, column: tokenizer.rekey(
            rows, column, normalize_number
        ),
    }
    actions[options.action](
        spark.read.parquet(options.input), options.column
    ).write.parquet(options.output)


def _build_tokenizer(spark: SparkSession, options: argparse.Namespace) -> Tokenizer:
    return Tokenizer(spark, options.secret_file.read_bytes().rstrip(b"\r\n"))


def _build_sources(spark: SparkSession, options: argparse.Namespace) -> Sources:
    if options.format == "catalog":
        sources = Sources.from_tables(
            lambda table: spark.table(f"{options.sources}.{table}")
        )
    else:
        sources = Sources.from_folder(spark, options.sources, options.format)
    return (
        sources.protected_by(_build_tokenizer(spark, options))
        if options.secret_file
        else sources
    )


def _resolve_period(options: argparse.Namespace) -> Period:
    as_of = options.as_of or DEFAULT_PERIOD.as_of
    return Period(as_of, options.horizon) if options.horizon else Period.ending(as_of)


def _setting(text: str) -> tuple[str, int]:
    name, _, number = text.partition("=")
    return name.replace("-", "_"), int(number)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="covermart", description="Monthly insurance features per customer."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def command(action: Command) -> argparse.ArgumentParser:
        options = commands.add_parser(
            action.__name__.replace("_", "-"), help=action.__doc__
        )
        options.set_defaults(run=action)
        return options

    def reading(action: Command) -> argparse.ArgumentParser:
        options = command(action)
        options.add_argument(
            "--sources", required=True, help="folder, or database, of the twelve tables"
        )
        options.add_argument(
            "--format", default="parquet", choices=("parquet", "orc", "catalog")
        )
        options.add_argument(
            "--secret-file",
            type=Path,
            help="the secret, if contract numbers are tokens",
        )
        return options

    def job(action: Command) -> argparse.ArgumentParser:
        options = reading(action)
        options.add_argument(
            "--target", required=True, help="folder of the feature table"
        )
        return options

    def dated(
        options: argparse.ArgumentParser, required: bool = True
    ) -> argparse.ArgumentParser:
        options.add_argument(
            "--as-of", type=date.fromisoformat, required=required, help="yyyy-mm-dd"
        )
        options.add_argument(
            "--horizon",
            type=date.fromisoformat,
            help="default: five years before --as-of",
        )
        return options

    job(load_history)
    dated(job(run))
    dated(job(restate)).add_argument(
        "--report", help="folder that collects the changed values of each run"
    )

    options = job(backfill)
    options.add_argument("--first", type=int, required=True, help="yyyymm")
    options.add_argument("--last", type=int, required=True, help="yyyymm")
    options.add_argument("--horizon-years", type=int, default=HORIZON_YEARS)
    options.add_argument(
        "--rebuild", action="store_true", help="build published months again"
    )

    options = dated(reading(query), required=False)
    options.add_argument("name", choices=QUERIES, metavar="name")
    options.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=N",
        help="a number for the query",
    )
    options.add_argument(
        "--target", help="where a query that keeps a table of its own keeps it"
    )
    options.add_argument("--output", help="new folder for the result")

    options = command(tokens)
    options.add_argument("action", choices=("protect", "unprotect", "normalize"))
    options.add_argument("--input", required=True)
    options.add_argument("--column", required=True)
    options.add_argument(
        "--secret-file",
        type=Path,
        required=True,
        help="local file that holds the secret",
    )
    options.add_argument("--output", required=True, help="new folder for the copy")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. Faulty sources, paths or options end it with a message and the exit code 2."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, function in QUERIES.items():
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("covermart").setLevel(logging.INFO)
    try:
        options.run(build_session(f"covermart {options.command}"), options)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        print(f"covermart: {error}", file=sys.stderr)
        return 2
    return 0
