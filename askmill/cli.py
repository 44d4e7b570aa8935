"""Command-line interface for running a job and writing or previewing its result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from askmill.jobs import JOBS
from askmill.session import build_session
from askmill.sources.warehouse import Warehouse
from askmill.streaming.runner import TriggerConfig


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options["job"]]
    options["pace"] = TriggerConfig(
        options.get("files_per_batch"), options.get("interval")
    )
    parameters = inspect.signature(job).parameters
    job_kwargs = {name: options[name] for name in parameters if name in options}
    result_df = job(build_session(options["master"]), **job_kwargs)
    if options["result_dir"]:
        result_df.write.parquet(options["result_dir"])
    else:
        result_df.show(truncate=40)
    if "output_dir" in job_kwargs:
        _print_table_paths(
            Warehouse(result_df.sparkSession, options["output_dir"]), options["compact"]
        )


def _print_table_paths(warehouse: Warehouse, compact: bool) -> None:
    """Optionally compact each table, then print its current paths, as old versions stay on disk."""
    for name in warehouse:
        if compact and len(warehouse.folders(name)) > 1:
            warehouse.compact(name)
        paths = warehouse.folders(name)
        compact_hint = (
            " (--compact merges them for other readers)" if len(paths) > 1 else ""
        )
        print(f"{name}: {' '.join(paths)}{compact_hint}")


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="askmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        help_text = inspect.getdoc(job).replace("``", "")
        _add_options(
            subparsers.add_parser(
                name, help=help_text.splitlines()[0], description=help_text
            ),
            job,
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument(
        "--data-dir", required=True, help="folder of the tables to read"
    )
    parser.add_argument(
        "--result-dir", help="new folder for the result; else some rows are shown"
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "output_dir":
            parser.add_argument(
                "--output-dir", required=True, help="folder to write tables to"
            )
            parser.add_argument(
                "--compact", action="store_true", help="leave one folder a table"
            )
        elif name.endswith("_file"):
            parser.add_argument(
                f"--{name.replace('_', '-')}", default=parameter.default
            )
        elif name == "pace":
            parser.add_argument(
                "--files-per-batch", type=int, help="size of a micro-batch"
            )
            parser.add_argument(
                "--interval", help="keep running at a pace such as '1 minute'"
            )
        elif isinstance(parameter.default, int | float):
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=type(parameter.default),
                default=parameter.default,
                help="default: %(default)s",
            )
