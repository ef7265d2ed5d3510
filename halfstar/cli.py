"""CLI with one subcommand per job in :mod:`halfstar.plans`; job parameters become options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from halfstar.plans import (
    diagnostics,
    effects,
    exploration,
    exports,
    quality,
    recommendations,
    selection,
    splits,
    structure,
    updates,
)
from halfstar.session import build_session
from halfstar.sources.scratch import scratch_scope

_JOB_MODULES = (
    exports,
    quality,
    exploration,
    splits,
    selection,
    effects,
    diagnostics,
    recommendations,
    structure,
    updates,
)
_INPUT_DIR_HELP = {
    "data_dir": "folder of the Parquet tables",
    "export_dir": "folder of ratings.dat and movies.dat",
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions that require only a session and an input directory, by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
        and _get_required_params(function)[1:] in (["data_dir"], ["export_dir"])
    }


def _get_required_params(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="halfstar", description="Rating analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _, input_dir_param, *options = inspect.signature(job).parameters.values()
        subparser.add_argument(
            input_dir_param.name, help=_INPUT_DIR_HELP[input_dir_param.name]
        )
        for option in options:
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=_get_option_parser(option),
                default=option.default,
                help=None if option.default is None else "default: %(default)s",
            )
        subparser.add_argument("--save", help="write the result to this new folder")
        subparser.add_argument(
            "--format", default="parquet", choices=["parquet", "csv", "json"]
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="rows to print if not saving"
        )
        subparser.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            help="a Spark setting, KEY=VALUE",
        )
    return parser


def _get_option_parser(option: inspect.Parameter) -> Callable[[str], object]:
    """Return an option's type converter. Sequences and booleans use JSON, e.g. ``[0, 2.5]``."""
    if option.default is None:
        return int if str(option.annotation) == "int | None" else str
    return (
        json.loads if isinstance(option.default, tuple | bool) else type(option.default)
    )


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, save or print its result, and clean up its intermediate tables."""
    options = vars(_build_parser().parse_args(argv))
    job, save_path, file_format, n_rows = (
        options.pop(key) for key in ("job", "save", "format", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("halfstar").setLevel(logging.INFO)
    spark = build_session(settings=dict(options.pop("conf")))
    with scratch_scope():
        result_df = discover_jobs()[job](spark, **options)
        if save_path:
            result_df.write.save(
                save_path, file_format, mode="errorifexists", header=True
            )
        else:
            result_df.show(n_rows, truncate=60)
