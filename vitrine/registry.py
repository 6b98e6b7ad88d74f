"""Registry of the named queries from all packages."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from vitrine.analytics import queries as analytics
from vitrine.incremental import queries as incremental
from vitrine.learning import queries as learning
from vitrine.models import queries as models
from vitrine.plans import queries as plans
from vitrine.quality import queries as quality
from vitrine.reports import queries as reports
from vitrine.streaming import queries as streaming

Query = Callable[..., DataFrame]

# Every public function in a ``queries`` module takes a session, then an input source, then options.
QUERIES: dict[str, Query] = {
    name: function
    for module in (
        plans,
        models,
        quality,
        reports,
        incremental,
        streaming,
        analytics,
        learning,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_query_description(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).partition("\n")[0]


def requires_source_files(query: Query) -> bool:
    """Return whether the query needs source files and cannot read published tables instead."""
    return "folder" in inspect.signature(query).parameters


def options(query: Query) -> dict[str, object]:
    """Return the query's optional parameters and their defaults."""
    parameters = inspect.signature(query).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }
