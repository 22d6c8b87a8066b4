"""Command-line interface with one subcommand per job, plus ``query`` for the predefined queries."""

import argparse
import inspect
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tastemesh.jobs import accuracy, conversion, serving
from tastemesh.jobs.report import Report, build_report
from tastemesh.plans.index import get_all_queries
from tastemesh.session import start_session
from tastemesh.sources.tables import is_table_path
from tastemesh.storage.exports import write_table
from tastemesh.storage.scratch import temporary_tables


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str = ""
) -> Report:
    """Run a predefined query on the tables in a data directory."""
    queries = get_all_queries()
    if name not in queries:
        raise SystemExit(
            f"unknown query {name}; choose from {', '.join(sorted(queries))}"
        )
    if output and "output" not in inspect.signature(queries[name]).parameters:
        raise SystemExit(
            f"{name} writes nothing of its own; use --save to keep its result"
        )
    return build_report(queries[name](spark, data_dir, *([output] if output else [])))


COMMANDS: dict[str, Callable[..., Report]] = {
    "recommend": serving.recommend_recipes,
    "predict-nearest": serving.predict_from_nearest,
    "predict-candidates": serving.predict_from_candidates,
    "evaluate-candidates": accuracy.evaluate_candidates,
    "evaluate-ratings": accuracy.evaluate_rating_profile,
    "evaluate-dates": accuracy.evaluate_date_profile,
    "evaluate-nutrition": accuracy.evaluate_nutrition_profile,
    "evaluate-hashed-profiles": accuracy.evaluate_hashed_profiles,
    "evaluate-rescaled": accuracy.evaluate_rescaled,
    "evaluate-signatures": accuracy.evaluate_signatures,
    "load-ratings": conversion.load_ratings,
    "load-recipes": conversion.load_recipes,
    "ingest-ratings": conversion.ingest_ratings,
    "quarantine": conversion.quarantine_ratings,
    "export-shifted": conversion.export_shifted_ratings,
    "export-centred": conversion.export_centred_ratings,
    "export-similarities": conversion.export_similarities,
    "prepare-ingredients": conversion.prepare_ingredients,
    "ingredients": conversion.list_ingredients,
    "query": run_query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, mapping each job's required parameters to positional arguments and the rest to options."""
    parser = argparse.ArgumentParser(
        prog="tastemesh", description="Item-based recipe recommendation on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter_argument(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="also write the result rows to a new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows to print (default: 20)",
        )
    return parser


def _add_parameter_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    required = parameter.default is parameter.empty
    name = parameter.name if required else "--" + parameter.name.replace("_", "-")
    if parameter.name == "users":
        subparser.add_argument(
            name, help="user ids separated by commas, or a .parquet table of user_id"
        )
    elif parameter.annotation is bool:
        subparser.add_argument(name, action="store_true")
    elif required:
        subparser.add_argument(name, type=parameter.annotation)
    else:
        subparser.add_argument(
            name,
            type=parameter.annotation,
            default=parameter.default,
            help="default: %(default)r",
        )


def read_users(spark: SparkSession, ids_or_path: str) -> DataFrame:
    if is_table_path(ids_or_path):
        return spark.read.parquet(ids_or_path).select("user_id")
    try:
        user_ids = pa.array(
            [int(user_id) for user_id in ids_or_path.split(",")], pa.int64()
        )
    except (ValueError, OverflowError):
        raise SystemExit(
            f"{ids_or_path!r} is neither a list of user ids nor a .parquet table"
        ) from None
    return spark.createDataFrame(pa.table({"user_id": user_ids}))


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    command, save_path, n_rows_to_show = (
        args.pop(name) for name in ("command", "save", "show")
    )
    spark = spark or start_session(f"tastemesh {command}")
    if args.get("users") is not None:
        args["users"] = read_users(spark, args["users"])
    with temporary_tables(spark):
        result_df, metrics = COMMANDS[command](spark, **args)
        if save_path:
            result_df = write_table(result_df, save_path)
        if n_rows_to_show:
            result_df.show(n_rows_to_show, truncate=60)
    for name, value in metrics.items():
        print(f"{name}: {value}")
