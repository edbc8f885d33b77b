"""Registry of built-in queries: every public function in the job packages that takes `(spark, data_dir)`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hazeline import models, plans, streaming


@dataclass(frozen=True)
class Query:
    """A query and its equivalent DuckDB SQL, if it can be expressed in SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


def get_builtin_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    queries = {}
    for package in (plans, models, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_public_definition = (
                    function.__module__ == module.__name__ and not name.startswith("_")
                )
                if is_public_definition and list(
                    inspect.signature(function).parameters
                ) == ["spark", "data_dir"]:
                    queries[name] = Query(
                        function, getattr(module, f"{name.upper()}_SQL", None)
                    )
    return dict(sorted(queries.items()))
