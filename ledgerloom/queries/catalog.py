"""Registry of built-in queries by name, used by the CLI."""

import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from ledgerloom.queries import (
    analytics,
    backfills,
    catch_up,
    dashboard,
    derivations,
    exports,
    quality,
    reports,
)

_ARGUMENT_PARSERS = {
    Sequence[str]: lambda text: text.split(",") if text else [],
    Sequence[datetime]: lambda text: list(map(datetime.fromisoformat, text.split(","))),
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    str: str,
    int: int,
    float: float,
}


class BadParameter(ValueError):
    """Raised when a query is given an unsupported parameter or an invalid value."""


def parse_arguments(
    query: Callable[..., DataFrame], raw_args: Mapping[str, str], run_time: datetime
) -> dict[str, object]:
    """Parse strings into a query's keyword arguments.

    Lists are comma-separated. `run_time` supplies the defaults for the run_time, staged_at and as_of parameters.
    """
    parameters = dict(list(inspect.signature(query).parameters.items())[2:])
    time_defaults = {
        "run_time": run_time,
        "staged_at": run_time,
        "as_of": run_time.date(),
    }
    arguments = {
        name: value for name, value in time_defaults.items() if name in parameters
    }
    for name, raw_value in raw_args.items():
        annotation = parameters[name].annotation if name in parameters else None
        parser = next(
            (
                _ARGUMENT_PARSERS[arg_type]
                for arg_type in (annotation, *get_args(annotation))
                if arg_type in _ARGUMENT_PARSERS
            ),
            None,
        )
        if parser is None:
            raise BadParameter(
                f"{query.__name__} can't be given {name}; it takes {', '.join(parameters) or 'nothing'}"
            )
        try:
            arguments[name] = parser(raw_value)
        except ValueError as error:
            raise BadParameter(f"{name}: {error}") from error
    return arguments


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `modules`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = discover_queries(
    analytics, dashboard, quality, derivations, reports, exports, backfills, catch_up
)
