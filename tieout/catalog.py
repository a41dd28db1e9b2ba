"""Registry of query functions, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tieout import streaming
from tieout.plans import (
    books,
    breaks,
    comparisons,
    estimates,
    feeds,
    funds,
    identity,
    models,
    reports,
    steps,
)

QUERY_MODULES = (
    reports,
    feeds,
    books,
    funds,
    comparisons,
    breaks,
    identity,
    estimates,
    models,
    streaming,
    steps,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in QUERY_MODULES for name in module.__all__
}
