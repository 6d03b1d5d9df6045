"""Catalog of the queries that run on a directory of input tables, and their reference SQL."""

from __future__ import annotations

import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_QUERY_MODULES = (
    "jobs.queries",
    "plans.reports.queries",
    "plans.spend.queries",
    "plans.billing.queries",
    "plans.accounts.queries",
    "plans.crm.queries",
    "plans.quality.queries",
    "streaming.queries",
    "models.queries",
    "plans.extracts.bills",
    "plans.extracts.companies",
    "plans.extracts.months",
)

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def discover_queries() -> dict[str, Query]:
    """Return all public ``(spark, data_dir)`` query functions, keyed by name."""
    modules = [importlib.import_module(f"tallyhouse.{name}") for name in _QUERY_MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def load_reference_sql(name: str) -> str | None:
    """Return DuckDB SQL that exactly reproduces result ``name`` from the input tables, or None.

    The SQL is loaded from ``sql/<name>.sql`` next to the code. A ``-- uses: a, b`` directive lists
    other SQL files it depends on, which are prepended as common table expressions.
    The files exist only in the source tree, not in the installed package.
    """
    sql_files = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}
    if name not in sql_files:
        return None
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for dependencies in _USES_DIRECTIVE.findall(sql):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
