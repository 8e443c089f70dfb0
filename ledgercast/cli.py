"""Command-line interface for the scheduled jobs and named queries."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from ledgercast.book import Book
from ledgercast.jobs import saved_models
from ledgercast.jobs.forecast import run_forecast
from ledgercast.jobs.ledger_load import (
    run_ledger_load,
    run_year_end_rollover,
    screen_export,
)
from ledgercast.jobs.refresh import run_monthly_refresh, run_snapshot_backfill
from ledgercast.jobs.renewal import run_renewal
from ledgercast.jobs.tracking import LINE_JOBS, ingest_exports
from ledgercast.jobs.year_end import run_year_end_cycle
from ledgercast.ml import forests
from ledgercast.ml.boosting import BoostingSearch
from ledgercast.ml.renewal import STANDARD_RACE
from ledgercast.ml.revenue import STANDARD_SEARCH, TRAINING_SEARCH
from ledgercast.plans.index import named_queries
from ledgercast.session import build_session
from ledgercast.sources.exports import read_export_folder
from ledgercast.sources.folders import Location
from ledgercast.sources.published import publish_csv, publish_parquet


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgercast", description="Renewal analytics on a revenue ledger."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        summary: str,
        handler,
        has_input: bool = True,
        has_checks: bool = False,
        has_output: bool = True,
    ):
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        if has_input:
            subparser.add_argument(
                "--input", required=True, help="folder of the input tables"
            )
        if has_output:
            subparser.add_argument(
                "--output", required=True, help="folder to publish in"
            )
        if has_checks:
            subparser.add_argument(
                "--strict", action="store_true", help="stop if a check fails"
            )
        return subparser

    load = add_command(
        "load", "replace the stored ledger's current year by a fresh export", _run_load
    )
    load.add_argument(
        "--max-lost-share",
        type=float,
        help="refuse an export that lacks more of any month's lines",
    )
    rollover = add_command(
        "rollover",
        "close the stored year if its fourth quarter is complete",
        _run_rollover,
        has_input=False,
    )

    forecast = add_command(
        "forecast",
        "forecast renewal revenue for four quarters",
        _run_forecast,
        has_checks=True,
    )
    forecast.add_argument(
        "--run-id", help="names the run; by default the as-of quarter"
    )
    renewal = add_command(
        "renewal",
        "predict and explain each client's renewals",
        _run_renewal,
        has_checks=True,
    )
    year_end = add_command(
        "year-end",
        "load, forecast, roll the window, load a correction, predict renewals",
        _run_year_end,
    )
    year_end.add_argument(
        "--correction", help="folder of export files that correct the closed year"
    )

    train_forecast = add_command(
        "train-forecast",
        "search and save the forecast models",
        _train_forecast,
        has_output=False,
    )
    train_renewal = add_command(
        "train-renewal",
        "search and save the renewal models",
        _train_renewal,
        has_output=False,
    )
    score_forecast = add_command(
        "score-forecast", "forecast every entity with saved models", _score_forecast
    )
    score_renewal = add_command(
        "score-renewal", "predict renewals with saved models", _score_renewal
    )
    model_parsers = (train_forecast, train_renewal, score_forecast, score_renewal)

    for subparser in model_parsers:
        subparser.add_argument(
            "--models", required=True, help="folder of the saved models"
        )
    for subparser in (score_forecast, score_renewal):
        help_text = "refuse to score if more of any model's features have drifted since training"
        subparser.add_argument(
            "--max-drifted-share", type=float, default=1.0, help=help_text
        )
    for subparser in (load, year_end):
        subparser.add_argument(
            "--exports",
            help="folder of export files; by default the table of them is read",
        )
    for subparser in (load, rollover, forecast, renewal, year_end, *model_parsers):
        subparser.add_argument("--store", help="folder of the ledger store")
    for subparser in (forecast, renewal, year_end, train_forecast, train_renewal):
        subparser.add_argument("--seed", type=int, default=forests.SEED)
    for subparser, default_search in (
        (forecast, STANDARD_SEARCH),
        (year_end, STANDARD_SEARCH),
        (train_forecast, TRAINING_SEARCH),
    ):
        subparser.add_argument(
            "--trials",
            type=int,
            default=default_search.trials,
            help="settings tried per revenue model",
        )
        subparser.add_argument(
            "--max-rounds",
            type=int,
            default=default_search.max_rounds,
            help="most trees per revenue model",
        )
    for subparser in (renewal, year_end, train_renewal):
        _add_forest_search_options(subparser)

    refresh = add_command(
        "refresh",
        "note this month's renewals in the prediction report",
        _run_refresh,
        has_checks=True,
    )
    refresh.add_argument(
        "--report", required=True, help="folder of the prediction report"
    )
    refresh.add_argument("--exports", required=True, help="folder of export files")
    refresh.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="as yyyy-mm-dd",
    )

    add_command(
        "backfill",
        "rebuild the missing monthly snapshots of the prediction report",
        _run_backfill,
    )

    ingest = add_command(
        "ingest",
        "load the export files that have arrived since the last run",
        _run_ingest,
        has_input=False,
    )
    ingest.add_argument(
        "--inbox", required=True, help="folder in which export files arrive"
    )
    ingest.add_argument(
        "--packed", action="store_true", help="they arrive as rows of Parquet files"
    )

    track = add_command(
        "track",
        "update a live table with the lines that have arrived since the last run",
        _run_tracking,
    )
    track.add_argument("table", choices=LINE_JOBS)
    track.add_argument(
        "--inbox",
        required=True,
        help="folder in which Parquet files of revenue lines arrive",
    )

    query = add_command("query", "publish the result of a named query", _run_query)
    query.add_argument(
        "name", choices=named_queries(), metavar="name", help="one of the queries below"
    )
    query.add_argument(
        "--csv", action="store_true", help="publish CSV instead of Parquet"
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {query_func.__doc__.splitlines()[0]}"
        for name, query_func in named_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgercast").setLevel(logging.INFO)
    options.run(build_session(options.master), options)


def _add_forest_search_options(parser: argparse.ArgumentParser) -> None:
    for option, default, help_text in (
        ("--trees", forests.TREE_COUNTS, "forest sizes to try"),
        ("--depths", forests.DEPTHS, "tree depths to try"),
        ("--leaf-rows", forests.LEAF_ROWS, "leaf sizes to try"),
    ):
        parser.add_argument(
            option, type=int, nargs="+", default=default, help=help_text
        )
    parser.add_argument(
        "--bootstrap-only",
        action="store_true",
        help="try only forests on resampled rows",
    )
    for option, default, help_text in (
        (
            "--tree-divisor",
            STANDARD_RACE.tree_divisor,
            "candidates race with their trees divided by this",
        ),
        (
            "--drop-at",
            STANDARD_RACE.drop_at,
            "standard errors by which a candidate must trail to drop out",
        ),
    ):
        parser.add_argument(option, type=type(default), default=default, help=help_text)


def _build_boosting_search(options: argparse.Namespace) -> BoostingSearch:
    return BoostingSearch(options.trials, options.max_rounds, options.seed)


def _build_forest_search(options: argparse.Namespace) -> forests.ForestSearch:
    bootstrap_values = (True,) if options.bootstrap_only else (True, False)
    grid = forests.forest_grid(
        options.trees, options.depths, options.leaf_rows, bootstrap_values, options.seed
    )
    return forests.ForestSearch(grid, options.tree_divisor, options.drop_at)


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    folders = (options.input, options.output, options.exports, options.store)
    run_ledger_load(spark, *folders, max_lost_share=options.max_lost_share)


def _run_rollover(spark: SparkSession, options: argparse.Namespace) -> None:
    run_year_end_rollover(spark, options.output, options.store)


def _run_forecast(spark: SparkSession, options: argparse.Namespace) -> None:
    run_forecast(
        spark,
        options.input,
        options.output,
        _build_boosting_search(options),
        options.run_id,
        options.strict,
        options.store,
    )


def _run_renewal(spark: SparkSession, options: argparse.Namespace) -> None:
    run_renewal(
        spark,
        options.input,
        options.output,
        _build_forest_search(options),
        options.strict,
        options.store,
    )


def _train_forecast(spark: SparkSession, options: argparse.Namespace) -> None:
    saved_models.run_forecast_training(
        spark,
        options.input,
        options.models,
        _build_boosting_search(options),
        options.store,
    )


def _train_renewal(spark: SparkSession, options: argparse.Namespace) -> None:
    saved_models.run_renewal_training(
        spark,
        options.input,
        options.models,
        _build_forest_search(options),
        options.store,
    )


def _score_forecast(spark: SparkSession, options: argparse.Namespace) -> None:
    folders = (options.input, options.models, options.output, options.store)
    saved_models.run_forecast_scoring(spark, *folders, options.max_drifted_share)


def _score_renewal(spark: SparkSession, options: argparse.Namespace) -> None:
    folders = (options.input, options.models, options.output, options.store)
    saved_models.run_renewal_scoring(spark, *folders, options.max_drifted_share)


def _run_year_end(spark: SparkSession, options: argparse.Namespace) -> None:
    output = Location(spark, options.output)
    correction = None
    if options.correction:
        correction = screen_export(
            read_export_folder(spark, options.correction), output / "correction"
        )
    folders = (options.input, options.output, options.store, options.exports)
    summary = run_year_end_cycle(
        spark,
        *folders,
        correction,
        _build_boosting_search(options),
        _build_forest_search(options),
    )
    publish_csv(summary, output / "year_end_summary")


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    folders = (options.input, options.report, options.exports, options.output)
    run_monthly_refresh(spark, *folders, options.run_date, options.strict)


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    run_snapshot_backfill(spark, options.input, options.output)


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    ingest_exports(
        Location(spark, options.inbox), Location(spark, options.output), options.packed
    )


def _run_tracking(spark: SparkSession, options: argparse.Namespace) -> None:
    run_incremental_job = LINE_JOBS[options.table]
    run_incremental_job(
        Book(spark, options.input),
        Location(spark, options.inbox),
        Location(spark, options.output),
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    publish = publish_csv if options.csv else publish_parquet
    publish(
        named_queries()[options.name](spark, options.input),
        Location(spark, options.output) / options.name,
    )
