"""Run a named query over a folder of input tables, or run a warehouse maintenance command."""

import argparse
import inspect
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from streetledger.catalog import get_query_registry
from streetledger.plans import upkeep
from streetledger.plans.weekly import IncompleteExtractError, latest_run_date
from streetledger.quality.processed import changes_since_backup
from streetledger.session import get_session
from streetledger.sources.tables import LOSSLESS_CSV
from streetledger.sources.warehouse import Warehouse


def show_last_changes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Show the requests that differ between a warehouse's processed table and its backup."""
    return changes_since_backup(Warehouse(spark, warehouse))


def restore_backup(spark: SparkSession, warehouse: str) -> DataFrame:
    """Roll back a warehouse's processed table to its latest backup."""
    return upkeep.restore(Warehouse(spark, warehouse)).read()


def list_table_paths(spark: SparkSession, warehouse: str, table: str) -> list[str]:
    """List the paths of a table's current snapshot, for a dashboard or another tool to read."""
    snapshots = Warehouse(spark, warehouse).snapshots(table)
    return snapshots.paths(snapshots.current().parts)


def list_unused_paths(spark: SparkSession, warehouse: str) -> list[str]:
    """List superseded data paths, which are safe to delete while no job is running."""
    return Warehouse(spark, warehouse).unused_paths()


def day(text: str) -> date:
    """Parse an ISO date (2025-11-02), 'today', or 'latest' (the most recent scheduled weekly run)."""
    aliases = {"today": date.today, "latest": latest_run_date}
    return aliases[text]() if text in aliases else date.fromisoformat(text)


_DATE_ARG_KWARGS = {"type": day, "metavar": "DAY|today|latest"}
_ARG_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    date: _DATE_ARG_KWARGS,
    date | None: _DATE_ARG_KWARGS | {"default": "today"},
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    Sequence[str]: {"nargs": "+"},
}
_HELP = {
    "data_dir": "the folder of input tables",
    "output_dir": "the warehouse to store tables in; without one, nothing is kept",
    "warehouse": "the folder that was given to the jobs as --output-dir",
    "table": "the name of a stored table, such as request_history",
    "by_header": "find the columns of each request file by its header and not by position",
    "require_complete": "stop before any table changes if an extract lacks a page",
    "publish": "also bring the dashboard's tables up to date",
    "fold": "rewrite the table with one row per request; otherwise deliveries are only appended",
    "into_history": "also back up history and replace its tail with the result",
}


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add a CLI argument for each command parameter after the session. Parameters with defaults become options.

    On the CLI, the run date defaults to one based on the current date instead of the function's fixed default.
    """
    signature = inspect.signature(command)
    for parameter in list(signature.parameters.values())[1:]:
        help_text = _HELP.get(parameter.name, "default: %(default)s")
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, help=help_text)
        else:
            flag = f"--{parameter.name.replace('_', '-')}"
            arg_kwargs = _ARG_KWARGS_BY_TYPE.get(parameter.annotation, {})
            default = "latest" if parameter.name == "run_date" else parameter.default
            parser.add_argument(
                flag, **{"default": default, "help": help_text} | arg_kwargs
            )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--save-to",
            help="write the whole result to this new folder; as CSV if it ends in .csv",
        )


def _parser(program: str, commands: Iterable[Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands:
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=command)
        _add_arguments(subparser, command)
    return parser


def run(
    program: str, commands: Iterable[Callable], argv: Sequence[str] | None = None
) -> None:
    """Parse the arguments and run the selected command. DataFrames are previewed unless ``--save-to`` is given."""
    arguments = vars(_parser(program, commands).parse_args(argv))
    command = arguments.pop("command")
    output_path = arguments.pop("save_to", None)
    try:
        result = command(get_session(), **arguments)
    except (FileNotFoundError, IncompleteExtractError) as error:
        raise SystemExit(f"{program}: {error}") from error
    if not isinstance(result, DataFrame):
        print(*result, sep="\n", end="\n" if result else "")
    elif output_path is None:
        result.show(truncate=40)
    elif output_path.endswith(".csv"):
        result.write.options(**LOSSLESS_CSV).csv(output_path)
    else:
        result.write.parquet(output_path)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query or warehouse command."""
    maintenance_commands = (
        show_last_changes,
        restore_backup,
        list_table_paths,
        list_unused_paths,
    )
    run("streetledger", (*get_query_registry().values(), *maintenance_commands), argv)
