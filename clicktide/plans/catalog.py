"""Registry of named queries, used by the CLI and the tests."""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame

from clicktide.plans import (
    audience,
    backfill,
    bursts,
    core_jobs,
    counts,
    estimates,
    ingest,
    journeys,
    lateness,
    models,
    sessions,
    shared_events,
    streams,
)

_MODULES = (
    core_jobs,
    streams,
    ingest,
    counts,
    bursts,
    sessions,
    lateness,
    journeys,
    audience,
    backfill,
    shared_events,
    estimates,
    models,
)

# Every public function defined in these modules is registered as a query under its name.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def equivalent_sql(name: str) -> str | None:
    """Return a query's DuckDB SQL from the uppercase constant of the same name, if one exists."""
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )
