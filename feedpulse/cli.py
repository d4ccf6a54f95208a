"""Command-line interface: ``python -m feedpulse JOB ...``. Options are derived from each job's signature."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from feedpulse.functions.periods import DateRange
from feedpulse.operators.units import Pair
from feedpulse.plans import (
    audience,
    comparisons,
    cube,
    experiments,
    ingest,
    inspection,
    monitoring,
    reports,
    responders,
    retention,
    sequences,
    users,
)
from feedpulse.plans.stages import experiment, load, monitor, report
from feedpulse.session import build_session
from feedpulse.sources.logs import Log
from feedpulse.streaming import alerts, dashboards, exports
from feedpulse.streaming import cube as cube_stream
from feedpulse.streaming import experiments as experiment_stream
from feedpulse.streaming import retention as retention_stream

_JOB_MODULES = (
    *(
        ingest,
        inspection,
        cube,
        users,
        sequences,
        reports,
        monitoring,
        retention,
        audience,
    ),
    *(experiments, comparisons, responders),
    *(exports, dashboards, alerts, cube_stream, retention_stream, experiment_stream),
    *(load, report, monitor, experiment),
)

# Maps each parameter type to its argparse metavar and parsing function.
_TYPE_PARSERS: dict[type, tuple[str, Callable[[str], Any]]] = {
    date: ("YYYY-MM-DD", date.fromisoformat),
    datetime: ("YYYY-MM-DDTHH:MM", datetime.fromisoformat),
    timedelta: ("MINUTES", lambda text: timedelta(minutes=float(text))),
    DateRange: ("FIRST..LAST", DateRange.parse),
    Pair: ("CONTROL:TREATMENT", Pair.parse),
    Log: ("feed|messages", Log.named),
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions in the job modules that take ``spark`` and return a DataFrame."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and get_type_hints(function).get("return") is DataFrame
        and "spark" in inspect.signature(function).parameters
    }


def build_parser(now: datetime) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. ``run_date`` and ``run_time`` default to ``now``."""
    parser = argparse.ArgumentParser(
        prog="feedpulse", description="Product analytics for a feed and a messenger."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    time_defaults = {"run_date": now.date(), "run_time": now}
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
        )
        type_hints = get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            else:
                flag = "--" + parameter.name.replace("_", "-")
                default = time_defaults.get(parameter.name, parameter.default)
                subparser.add_argument(
                    flag,
                    default=default,
                    **_get_argparse_options(type_hints[parameter.name]),
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(build_parser(datetime.now(timezone.utc)).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    result_df = job(spark or build_session(f"feedpulse {job.__name__}"), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=80)


class _ReadMapping(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes NAME=VALUE pairs")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


def _get_argparse_options(type_hint: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for parsing a value of the given type."""
    if get_origin(type_hint) is UnionType:
        return _get_argparse_options(
            next(member for member in get_args(type_hint) if member is not NoneType)
        )
    if get_origin(type_hint) is Sequence:
        return {"nargs": "+", **_get_argparse_options(get_args(type_hint)[0])}
    if get_origin(type_hint) is Mapping:
        return {"nargs": "*", "metavar": "NAME=VALUE", "action": _ReadMapping}
    if type_hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    metavar, converter = _TYPE_PARSERS.get(type_hint, (None, type_hint))
    return {"metavar": metavar, "type": converter}
