"""Command-line interface with one subcommand per job and one option per keyword argument."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path
from types import NoneType, UnionType
from typing import get_args, get_origin

from ballotmill.jobs import JOBS
from ballotmill.session import build_session
from ballotmill.sources.database import Database
from ballotmill.sources.tables import Source

_DATABASE_FILE_HELP = "a .json file with a database's JDBC 'url' and, if needed, 'properties' and 'connections'"
_OPTION_HELP = {
    "database": _DATABASE_FILE_HELP,
    "files_per_batch": "how many new files make one batch; default: all",
    "links_csv": "a CSV link list to use instead of the source's table",
    "out": "the folder for the job's outputs; default: a new one under spark.checkpoint.dir",
    "party_source": "a folder with a parties table, to which misspelled names are matched",
    "regions": "the region codes to export; default: all",
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run one job, then save or show its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, master, save_path, n_rows = (
        options.pop(name) for name in ("job", "master", "save", "show")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result_df = jobs[job_name](build_session(master), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(n_rows, truncate=60)


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser from the jobs' docstrings and signatures."""
    parser = argparse.ArgumentParser(
        "ballotmill", description="Run one job over the tables of a source."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _, source_param, *option_params = inspect.signature(job).parameters.values()
        if source_param.annotation is str:
            subparser.add_argument("source", help="a folder of Parquet tables")
        else:
            subparser.add_argument(
                "source",
                type=_parse_source,
                help=f"a folder of Parquet tables, or {_DATABASE_FILE_HELP}",
            )
        for param in option_params:
            subparser.add_argument(
                "--" + param.name.replace("_", "-"),
                default=param.default,
                **_build_option_kwargs(param),
            )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet table"
        )
        subparser.add_argument(
            "--show",
            metavar="N",
            type=int,
            default=20,
            help="rows to print when not saving",
        )
    return parser


def _build_option_kwargs(param: inspect.Parameter) -> dict:
    param_type = param.annotation
    if isinstance(param_type, UnionType):
        (param_type,) = set(get_args(param_type)) - {NoneType}
    help_kwargs = {"help": _OPTION_HELP.get(param.name, "default: %(default)s")}
    if param_type is bool:
        return {"action": "store_true"}
    if get_origin(param_type) is Sequence:
        return {"type": get_args(param_type)[0], "nargs": "+", **help_kwargs}
    return {
        "type": {Database: _load_database_config, datetime: _parse_timestamp}.get(
            param_type, param_type
        ),
        **help_kwargs,
    }


def _parse_source(location: str) -> Source:
    return _load_database_config(location) if location.endswith(".json") else location


def _load_database_config(path: str) -> Database:
    """Load connection details from a JSON file, which keeps passwords out of the process list."""
    return Database(**json.loads(Path(path).read_text(encoding="utf-8")))


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
