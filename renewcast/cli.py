"""Command-line interface. Run with ``python -m renewcast <command>`` or ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import SparkSession

from renewcast.catalog import FEATURES, NUMERIC_COLUMNS
from renewcast.jobs.audit import audit_warnings
from renewcast.jobs.evaluate import evaluate
from renewcast.jobs.locations import InputPaths, OutputPaths
from renewcast.jobs.prepare import prepare
from renewcast.jobs.run import ResumableRun
from renewcast.jobs.score import score
from renewcast.jobs.train import train
from renewcast.queries.common import AS_OF_CONFIG_KEY
from renewcast.queries.index import get_all_queries
from renewcast.session import build_session
from renewcast.settings import (
    ActivityRules,
    FeatureRules,
    HyperparameterGrid,
    PreparationConfig,
    ReportingConfig,
)
from renewcast.sources.tables import table_path


def _build_input_paths(args: argparse.Namespace) -> InputPaths:
    explicit_paths = {
        field.name: getattr(args, field.name) for field in fields(InputPaths)
    }
    if not args.tables and not all(explicit_paths.values()):
        raise ValueError("Name a folder of --tables, or the location of every input")
    return InputPaths(
        **{
            name: path or table_path(args.tables, name)
            for name, path in explicit_paths.items()
        }
    )


def _build_preparation_config(args: argparse.Namespace) -> PreparationConfig:
    rules = FeatureRules(
        require_opportunity=not args.keep_all_accounts,
        include_end=not args.exclude_period_end,
        term_as_flag=args.term_as_flag,
        activity=ActivityRules(
            strict=args.strict, strip_punctuation=args.strip_punctuation
        ),
    )
    return PreparationConfig(
        ReportingConfig(args.as_of, args.grace_months),
        args.test_share,
        args.seed,
        rules,
        model_features=tuple(
            name for name in args.features if name not in args.without
        ),
        multi_line_csv=not args.single_line_csv,
    )


def _build_param_grid(args: argparse.Namespace) -> HyperparameterGrid:
    return HyperparameterGrid(tuple(args.strengths), tuple(args.l1_ratios), args.folds)


def _prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    prepare(spark, _build_input_paths(args), args.out, _build_preparation_config(args))


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    train(spark, args.out, _build_param_grid(args))
    spark.read.parquet(args.out.tuning).drop("fold_accuracies").show(n=100)


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    score(spark, args.model or args.out.model, args.out.scoring_set, args.out.report)


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    evaluate(spark, args.out).orderBy("label", "prediction").show()


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    run = ResumableRun(
        spark,
        _build_input_paths(args),
        args.out,
        _build_preparation_config(args),
        _build_param_grid(args),
    )
    for result in run.start():
        print(f"{result.stage}: {result.action}, {result.stored_rows} rows")


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = _build_preparation_config(args)
    outcomes_df = audit_warnings(
        spark,
        _build_input_paths(args),
        args.out,
        settings,
        args.issued,
        _build_param_grid(args),
    )
    group_cols = ["prediction", "later_status", "came_true"]
    outcomes_df.groupBy(group_cols).count().orderBy(group_cols).show(truncate=False)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    spark.conf.set(AS_OF_CONFIG_KEY, args.as_of.isoformat())
    options = {"state": args.state} if "state" in args else {}
    result_df = get_all_queries()[args.name](spark, args.tables, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--out", required=True, type=OutputPaths.under, help="folder of all outputs"
    )

    as_of_parser = argparse.ArgumentParser(add_help=False)
    as_of_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="reporting date (today)",
    )

    prep_parser = argparse.ArgumentParser(add_help=False, parents=[as_of_parser])
    add_arg = prep_parser.add_argument
    add_arg("--tables", help="folder that holds the inputs as <name>.parquet")
    for field in fields(InputPaths):
        add_arg(
            f"--{field.name.replace('_', '-')}",
            help="a Parquet table, or a .csv file or glob",
        )
    add_arg("--grace-months", type=int, default=ReportingConfig.grace_months)
    add_arg("--test-share", type=float, default=PreparationConfig.test_share)
    add_arg("--seed", type=int, default=PreparationConfig.seed)
    column_kwargs = {"nargs": "+", "choices": NUMERIC_COLUMNS, "metavar": "COLUMN"}
    add_arg(
        "--features",
        default=FEATURES,
        help="the columns to learn from (the usual 38)",
        **column_kwargs,
    )
    add_arg(
        "--without", default=(), help="columns to leave out of those", **column_kwargs
    )
    flags = {
        "--single-line-csv": "no CSV cell holds a line break, so split large files between tasks",
        "--keep-all-accounts": "keep accounts without a closed, dated opportunity",
        "--exclude-period-end": "do not count events at the very end of a period",
        "--term-as-flag": "mark the term band with 1 instead of a count",
        "--strict": "stop at an unreadable usage row",
        "--strip-punctuation": "drop signs and decimal points from usage numbers",
    }
    for flag, help_text in flags.items():
        add_arg(flag, action="store_true", help=help_text)

    grid_parser = argparse.ArgumentParser(add_help=False)
    grid_parser.add_argument(
        "--strengths", type=float, nargs="+", default=HyperparameterGrid.strengths
    )
    grid_parser.add_argument(
        "--l1-ratios", type=float, nargs="+", default=HyperparameterGrid.l1_ratios
    )
    grid_parser.add_argument("--folds", type=int, default=HyperparameterGrid.folds)

    parser = argparse.ArgumentParser(
        prog="renewcast", description="Renewal and churn analytics"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, help_text: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(action=handler)
        return subparser

    add_command(
        "run",
        _run,
        "do all four stages, reusing those up to date",
        output_parser,
        prep_parser,
        grid_parser,
    )
    add_command(
        "prepare",
        _prepare,
        "turn exports into scoring, train and test sets",
        output_parser,
        prep_parser,
    )
    add_command(
        "train",
        _train,
        "tune and fit the model, and predict the test set",
        output_parser,
        grid_parser,
    )
    score_parser = add_command("score", _score, "write the churn report", output_parser)
    score_parser.add_argument(
        "--model", help="a table of weights to use instead of the trained model"
    )
    add_command(
        "evaluate",
        _evaluate,
        "store and show the hold-out confusion matrix",
        output_parser,
    )
    audit_parser = add_command(
        "audit",
        _audit,
        "see which past warnings came true",
        output_parser,
        prep_parser,
        grid_parser,
    )
    audit_parser.add_argument(
        "--issued",
        required=True,
        type=date.fromisoformat,
        help="the earlier reporting date",
    )

    base_query_parser = argparse.ArgumentParser(add_help=False, parents=[as_of_parser])
    base_query_parser.add_argument(
        "--tables", required=True, help="folder of the input tables"
    )
    base_query_parser.add_argument(
        "--save", help="write the result to a new Parquet table"
    )
    query_names = sorted(get_all_queries())
    query_parser = add_command(
        "query", _query, "run one of the ready-made queries", base_query_parser
    )
    query_parser.add_argument(
        "name", choices=query_names, metavar="NAME", help="%(choices)s"
    )
    stream_parser = add_command(
        "stream",
        _query,
        "feed a stream or an upsert what is new to it",
        base_query_parser,
    )
    stream_names = [
        name
        for name in query_names
        if "state" in inspect.signature(get_all_queries()[name]).parameters
    ]
    stream_parser.add_argument(
        "name", choices=stream_names, metavar="NAME", help="%(choices)s"
    )
    stream_parser.add_argument(
        "--state", required=True, help="folder of its tables and checkpoint"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("renewcast").setLevel(logging.INFO)
    args.action(build_session(), args)
