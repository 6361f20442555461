"""Entry points for every plan and job: ``query(spark, data_dir) -> DataFrame``.

The tables in ``data_dir`` are described in :mod:`playstar.sources.tables` and are read-only.
Queries that write data use a scratch warehouse. Where a query has a DuckDB SQL equivalent, it is
defined after the query as ``<NAME>_SQL``, and the tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Discover the public query functions in this package's modules, keyed by name."""
    module_names = [
        info.name for info in pkgutil.iter_modules(__path__) if info.name[0] != "_"
    ]
    modules = [
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in module_names
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
