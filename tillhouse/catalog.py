"""Registry of named queries: the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "warehouse",
    "reporting",
    "plans",
    "incremental",
    "streaming",
    "quality",
    "analytics",
    "learning",
)


def get_package_queries(package: str) -> dict[str, Query]:
    """Return a package's queries by name, in definition order."""
    module = import_module(f"tillhouse.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries of all packages by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
