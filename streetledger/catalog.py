"""Registry of named queries, used by the CLI and the tests."""

from collections.abc import Callable
from inspect import isfunction
from types import ModuleType

from pyspark.sql import DataFrame

from streetledger.models import queries as models
from streetledger.plans import queries as plans
from streetledger.quality import queries as quality
from streetledger.reports import queries as reports
from streetledger.streaming import queries as streaming

Query = Callable[..., DataFrame]


def collect_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_registry() -> dict[str, Query]:
    """Return all service request queries by name. Each takes a SparkSession and an input table directory."""
    return collect_queries(plans, quality, reports, streaming, models)
