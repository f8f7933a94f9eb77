"""Command-line interface: parse arguments, create a Spark session and dispatch a command."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.errors import AnalysisException

from tripstrata.commands import Commands, UsageError
from tripstrata.jobs import JOBS_BY_SUBJECT
from tripstrata.session import create_session
from tripstrata.settings import Settings, SettingsError
from tripstrata.sources.landing import UnreadableSource
from tripstrata.sources.versions import NotStored, ShapeMismatch

COMMANDS = {
    name: method for name, method in vars(Commands).items() if not name.startswith("_")
}
# Errors caused by user input, reported as a message without a traceback.
USER_ERRORS = (
    AnalysisException,
    NotStored,
    SettingsError,
    ShapeMismatch,
    UnreadableSource,
    UsageError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    name = options["command"]
    if name == "jobs":
        _list_jobs()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripstrata").setLevel(logging.INFO)
    try:
        settings = (
            Settings.from_file(options["settings"])
            if options["settings"]
            else Settings()
        )
        spark = create_session(f"tripstrata {name}", settings.spark_conf())
        bound_args = inspect.signature(COMMANDS[name]).bind_partial(
            Commands(spark, settings)
        )
        bound_args.arguments.update(
            {p.name: options[p.name] for p in _get_parameters(COMMANDS[name])}
        )
        COMMANDS[name](*bound_args.args, **bound_args.kwargs)
    except USER_ERRORS as error:
        print(
            f"tripstrata {name}: {str(error).strip().splitlines()[0]}", file=sys.stderr
        )
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripstrata")
    parser.add_argument(
        "--settings", metavar="FILE", help="deployment settings in TOML"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, method in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(method), description=method.__doc__
        )
        for parameter in _get_parameters(method):
            _add_argument(subparser, parameter)
    subparsers.add_parser("jobs", help="List the jobs that 'run' knows.")
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name = parameter.name
    choices = get_args(parameter.annotation)
    kwargs = {"choices": choices} if choices else {"type": parameter.annotation}
    option = f"--{name.replace('_', '-')}"
    if parameter.annotation is bool:
        parser.add_argument(option, action="store_true")
    elif parameter.kind is parameter.KEYWORD_ONLY:
        parser.add_argument(option, default=parameter.default, **kwargs)
    elif parameter.kind is parameter.VAR_POSITIONAL:
        parser.add_argument(name, metavar=name.upper(), nargs="*", **kwargs)
    else:
        parser.add_argument(name, metavar=name.upper(), **kwargs)


def _get_parameters(method: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(method).parameters.values())[1:]


def _get_doc_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _list_jobs() -> None:
    for subject, jobs in JOBS_BY_SUBJECT.items():
        print(subject)
        for job in jobs:
            print(f"  {job.__name__:30}{_get_doc_summary(job)}")
