"""Command-line interface. Cluster settings come from ``spark-submit``; none are set here."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from lapsewise.functions.parsing import TIME_FORMATS
from lapsewise.jobs.load import (
    STRICT_RULES,
    LoadRules,
    UnusableInputError,
    load_exports,
)
from lapsewise.jobs.prepare import prepare_sales
from lapsewise.jobs.rescore import score_with_saved_model, train_and_save
from lapsewise.jobs.settings import DEFAULT_SETTINGS, RunSettings
from lapsewise.jobs.train import run_on_prepared, run_on_sales
from lapsewise.jobs.translate import translate_results
from lapsewise.models.learners import LEARNERS
from lapsewise.operators.cleaning import filter_valid_sales
from lapsewise.operators.profiles import build_profile
from lapsewise.sources.scratch import scratch_space
from lapsewise.streaming.customers import LapseAlertStream, ProfileStream
from lapsewise.streaming.exports import ExportIngest


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the arguments, run the command, and clean up its scratch tables.

    If the input has no valid sales, exit with status 1 before overwriting any results.
    """
    parser = build_parser()
    args = parser.parse_args(argv)
    overrides = {
        f.name: getattr(args, f.name)
        for f in fields(RunSettings)
        if hasattr(args, f.name)
    }
    try:
        settings = RunSettings(**overrides)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.builder.getOrCreate()
    try:
        with scratch_space(spark):
            args.command(spark, args, settings)
    except UnusableInputError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="lapsewise", description="Customer churn on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command, option_groups in (
        (
            "run",
            _run_pipeline,
            [
                _add_sales_options,
                _add_training_options,
                _add_export_options,
                _add_no_train_option,
            ],
        ),
        ("prepare", _run_prepare, [_add_sales_options]),
        (
            "train",
            _run_train,
            [_add_prepared_options, _add_training_options, _add_export_options],
        ),
        ("fit", _run_fit, [_add_sales_options, _add_training_options]),
        ("score", _run_score, [_add_sales_options, _add_model_options]),
        ("follow", _run_stream, [_add_stream_options]),
        ("translate", _run_translate, [_add_results_option]),
    ):
        options = subparsers.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        options.set_defaults(command=command)
        options.add_argument("--out", required=True, help="output folder")
        for add_options in option_groups:
            add_options(options)
    return parser


def _run_pipeline(
    spark: SparkSession, args: argparse.Namespace, settings: RunSettings
) -> None:
    """Prepare, train, evaluate and export in one step."""
    run_on_sales(_load_sales(spark, args), args.out, settings)


def _run_prepare(
    spark: SparkSession, args: argparse.Namespace, settings: RunSettings
) -> None:
    """Write the customer profile and the model dataset."""
    prepare_sales(_load_sales(spark, args), args.out, settings.churn_days)


def _run_train(
    spark: SparkSession, args: argparse.Namespace, settings: RunSettings
) -> None:
    """Train, evaluate and export from prepared files."""
    run_on_prepared(spark, args.profile, args.dataset, args.out, settings)


def _run_fit(
    spark: SparkSession, args: argparse.Namespace, settings: RunSettings
) -> None:
    """Train a model and save it for later scoring."""
    train_and_save(_profile(spark, args, settings), args.out, settings)


def _run_score(
    spark: SparkSession, args: argparse.Namespace, settings: RunSettings
) -> None:
    """Score customers with a saved model."""
    score_with_saved_model(
        _profile(spark, args, settings), args.model, args.out, settings.risk_cuts
    )


def _run_stream(
    spark: SparkSession, args: argparse.Namespace, settings: RunSettings
) -> None:
    """Process the files that arrive in a folder, each exactly once."""
    if args.job == "exports":
        job = ExportIngest(spark, args.inbox, args.out, _build_load_rules(args))
    else:
        job_class = ProfileStream if args.job == "profiles" else LapseAlertStream
        job = job_class(spark, args.inbox, args.out, settings.churn_days)
    job.run(args.every)


def _run_translate(
    spark: SparkSession, args: argparse.Namespace, _: RunSettings
) -> None:
    """Copy a run's CSV results under Spanish headers."""
    translate_results(spark, args.results, args.out)


def _load_sales(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.exports:
        rules = _build_load_rules(args, require_sales=True)
        return load_exports(spark, args.exports, f"{args.out}/quarantine", rules).sales
    sales = spark.read.parquet(args.sales)
    if filter_valid_sales(sales).isEmpty():
        raise UnusableInputError()
    return sales


def _build_load_rules(
    args: argparse.Namespace, require_sales: bool = False
) -> LoadRules:
    return LoadRules(args.date_formats, args.lenient, args.time_formats, require_sales)


def _profile(
    spark: SparkSession, args: argparse.Namespace, settings: RunSettings
) -> DataFrame:
    return build_profile(
        filter_valid_sales(_load_sales(spark, args)), settings.churn_days
    )


def _add_setting_option(
    options: argparse.ArgumentParser, name: str, help_text: str, **kwargs: object
) -> None:
    default = getattr(DEFAULT_SETTINGS, name)
    options.add_argument(
        f"--{name.replace('_', '-')}", default=default, help=help_text, **kwargs
    )


def _add_churn_days_option(options: argparse.ArgumentParser) -> None:
    _add_setting_option(
        options,
        "churn_days",
        "days of silence beyond which a customer has churned",
        type=int,
    )


def _add_risk_cuts_option(options: argparse.ArgumentParser) -> None:
    _add_setting_option(
        options,
        "risk_cuts",
        "three comma-separated probabilities between the risk bands",
    )


def _add_load_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--date-formats",
        nargs="+",
        default=STRICT_RULES.date_formats,
        help="how the exports write dates",
    )
    options.add_argument(
        "--time-formats",
        nargs="+",
        default=STRICT_RULES.time_formats,
        choices=list(TIME_FORMATS),
        help="how they write a time of day after the date",
    )
    options.add_argument(
        "--lenient", action="store_true", help="null bad values, keep their files"
    )


def _add_sales_options(options: argparse.ArgumentParser) -> None:
    source_group = options.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--exports", help="a CSV export or a folder of them")
    source_group.add_argument("--sales", help="a Parquet table of typed sales")
    _add_load_options(options)
    _add_churn_days_option(options)


def _add_prepared_options(options: argparse.ArgumentParser) -> None:
    options.add_argument("--profile", required=True, help="the prepared profile")
    options.add_argument("--dataset", required=True, help="the prepared model dataset")


def _add_training_options(options: argparse.ArgumentParser) -> None:
    _add_setting_option(options, "learner", "kind of model", choices=list(LEARNERS))
    _add_setting_option(
        options, "test_fraction", "share of the customers to hold out", type=float
    )
    _add_setting_option(options, "seed", "seed of the split and the learner", type=int)
    _add_setting_option(
        options,
        "ignore_features",
        "profile columns that the model must not see",
        nargs="+",
    )


def _add_export_options(options: argparse.ArgumentParser) -> None:
    _add_risk_cuts_option(options)
    _add_setting_option(
        options, "explain", "also write Shapley importances", action="store_true"
    )


def _add_no_train_option(options: argparse.ArgumentParser) -> None:
    _add_setting_option(
        options,
        "train",
        "go on after preparation",
        action=argparse.BooleanOptionalAction,
    )


def _add_model_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--model", required=True, help="the output folder of an earlier fit"
    )
    _add_risk_cuts_option(options)


def _add_stream_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "job", choices=["exports", "profiles", "alerts"], help="what to maintain"
    )
    options.add_argument(
        "--inbox", required=True, help="the folder in which files arrive"
    )
    options.add_argument(
        "--every", help="keep polling at this interval, like '10 minutes'"
    )
    _add_load_options(options)
    _add_churn_days_option(options)


def _add_results_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--results", required=True, help="the output folder of an earlier run"
    )
