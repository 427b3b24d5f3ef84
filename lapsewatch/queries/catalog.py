"""Registry of all built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lapsewatch.queries import (
    activity,
    evaluation,
    examples,
    feature_groups,
    features,
    ingestion,
    insights,
    modelling,
    streams,
)

_MODULES = (
    ingestion,
    features,
    feature_groups,
    activity,
    examples,
    modelling,
    evaluation,
    insights,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
