"""Command-line interface: ``python -m guestkeep <job> [options]``. Options are generated from each job's parameters.

Date and time options default relative to the current time, rather than to the fixed defaults used by the Python API.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import textwrap
import tomllib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from guestkeep.jobs import JOBS
from guestkeep.session import build_session
from guestkeep.settings import REPORT_DATE
from guestkeep.sources.outputs import Outputs

log = logging.getLogger(__name__)

JobsByCategory = Mapping[str, Sequence[Callable]]


def _time(text: str) -> datetime:
    return (
        datetime.now().replace(microsecond=0)
        if text == "now"
        else datetime.fromisoformat(text)
    )


def _day(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)


_PARSERS = {datetime: _time, date: _day}


def _moved_to_the_present(default: Any) -> Any:
    if isinstance(default, datetime):
        return _time("now")
    if isinstance(default, date):
        return default + (date.today() - REPORT_DATE)
    return (
        tuple(map(_moved_to_the_present, default))
        if isinstance(default, tuple)
        else default
    )


def _iter_parameters(target: Callable) -> Iterator[tuple[str, Any, Any]]:
    """Yield the name, type and default of each parameter of a job or settings class."""
    hints = get_type_hints(target)
    for name, parameter in inspect.signature(target).parameters.items():
        if name != "spark":
            param_types = (
                get_args(hints[name])
                if isinstance(hints[name], UnionType)
                else [hints[name]]
            )
            yield name, next(
                param_type for param_type in param_types if param_type is not NoneType
            ), parameter.default


def _add_options(
    parser: argparse.ArgumentParser, target: Callable, config: Mapping[str, Any]
) -> set[str]:
    """Add an option for each parameter, expanding settings classes into their fields, and return the option names."""
    names = set()
    for name, param_type, default in _iter_parameters(target):
        if is_dataclass(param_type):
            names |= _add_options(parser, param_type, config)
            continue
        if param_type is bool:
            kwargs = {"action": argparse.BooleanOptionalAction}
        elif get_origin(param_type) is tuple:
            kwargs = {
                "type": _PARSERS.get(get_args(param_type)[0], get_args(param_type)[0]),
                "nargs": "+",
            }
        else:
            kwargs = {"type": _PARSERS.get(param_type, param_type)}
        default = config.get(name, _moved_to_the_present(default))
        required = default is inspect.Parameter.empty
        help_text = "required" if required else f"default: {default}".replace("%", "%%")
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            default=default,
            required=required,
            help=help_text,
            **kwargs,
        )
        names.add(name)
    return names


def _build_arguments(target: Callable, options: argparse.Namespace) -> dict[str, Any]:
    arguments = {}
    for name, arg_type, _ in _iter_parameters(target):
        value = (
            arg_type(**_build_arguments(arg_type, options))
            if is_dataclass(arg_type)
            else getattr(options, name)
        )
        arguments[name] = tuple(value) if isinstance(value, list) else value
    return arguments


def parse_options(
    argv: Sequence[str], offered: JobsByCategory = JOBS
) -> argparse.Namespace:
    """Parse options. Precedence: command line, then the job's section of ``--config``, then its top-level keys."""
    common_parser = argparse.ArgumentParser(add_help=False, allow_abbrev=False)
    common_parser.add_argument("--config", help="a TOML file of options")
    common_parser.add_argument(
        "--show", type=int, default=20, help="how many rows of the result to print"
    )
    common_parser.add_argument(
        "--save-result",
        metavar="FOLDER",
        help="save the whole result as Parquet in FOLDER/<job>",
    )
    config = {}
    if path := common_parser.parse_known_args(argv)[0].config:
        with open(path, "rb") as file:
            config = tomllib.load(file)

    job_lines = [
        f"{category}: {', '.join(job.__name__ for job in jobs)}"
        for category, jobs in offered.items()
    ]
    parser = argparse.ArgumentParser(
        prog="guestkeep",
        description="Run a job and print the first rows of its result.",
        epilog="\n\n".join(
            textwrap.fill(line, 100, subsequent_indent="  ") for line in job_lines
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(
        metavar="job", required=True, help="one of the jobs below"
    )
    unknown = set(config)
    for job in (job for jobs in offered.values() for job in jobs):
        section = config.get(job.__name__, {})
        job_parser = subparsers.add_parser(
            job.__name__, parents=[common_parser], description=inspect.getdoc(job)
        )
        job_parser.set_defaults(job=job)
        names = _add_options(job_parser, job, {**config, **section})
        unknown = unknown - names - {job.__name__} | {
            f"{job.__name__}.{name}" for name in set(section) - names
        }
    if unknown:
        parser.error(f"{path} names unknown options: {', '.join(sorted(unknown))}")
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None, offered: JobsByCategory = JOBS) -> int:
    """Run one job and return the exit status: 0 on success, 1 on failure."""
    options = parse_options(sys.argv[1:] if argv is None else argv, offered)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("guestkeep").setLevel(logging.INFO)
    job_name = options.job.__name__
    try:
        spark = build_session(f"guestkeep {job_name}")
        result = options.job(spark, **_build_arguments(options.job, options))
        if options.save_result:
            result = Outputs(spark, options.save_result).save_parquet(job_name, result)
        result.show(options.show, truncate=False)
    except Exception:
        log.exception("%s failed", job_name)
        return 1
    return 0
