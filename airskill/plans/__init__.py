"""Predefined queries that take ``(spark, data_dir)`` and read a warehouse or a folder of ``<table>.parquet`` files.

Queries never write to ``data_dir``. Those that persist data use a new folder under
``spark.checkpoint.dir``. Each ``<area>_sql`` module is a DuckDB SQL reference implementation of ``<area>``,
and the tests compare their results. ``pinned`` contains variants of the reports for fixed periods.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

AREAS = (
    "verification",
    "index",
    "reports",
    "sensors",
    "learning",
    "quality",
    "staging",
    "feeds",
    "catalogs",
    "steps",
    "warehouse",
    "reconciliation",
    "streams",
)


def get_area_queries(area: str) -> dict[str, Callable]:
    """Return the public query functions defined in an area's module, keyed by name."""
    module = import_module(f"{__name__}.{area}")
    local_members = {
        name: member
        for name, member in vars(module).items()
        if inspect.getmodule(member) is module
    }
    return {
        name: query
        for name, query in local_members.items()
        if inspect.isfunction(query) and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable]:
    """Return the query functions of all areas, keyed by name."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }
