"""Job discovery, and reference SQL for the jobs whose results can be expressed in SQL."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from hazeline.plans import (
    auditing,
    compacting,
    geography,
    landing,
    learning,
    loading,
    modelling,
    publishing,
    refreshing,
    reporting,
    serving,
    timeseries,
)
from hazeline.streaming import alerts, incidents, ingest, stations, windows

_JOB_MODULES = (
    *(landing, loading, modelling, refreshing, compacting, publishing, serving),
    *(auditing, timeseries, reporting, geography, learning),
    *(ingest, stations, alerts, windows, incidents),
)
_SQL_PACKAGES = ("hazeline.plans", "hazeline.streaming")
_USES_DIRECTIVE_PATTERN = re.compile(
    r"^-- uses: (\w+)(?: = (\w+))?(?: from (\w+) as (\w+))?$", re.MULTILINE
)
_OMITS_DIRECTIVE_PATTERN = re.compile(r"^-- omits: (\w+)$", re.MULTILINE)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB query over the input tables that defines a job's expected result, or None.

    Tests compare job output against these queries, which favour clarity over performance. A SQL file
    declares its dependencies with header directives:

    * ``-- uses: city_hour`` exposes the result of ``city_hour.sql`` as a CTE of that name;
    * ``-- uses: after = city_day from merged as station_readings`` evaluates ``city_day.sql`` with
      ``merged`` substituted for that input table, and aliases the result as ``after``.
    """
    sql = _read_sql_file(name)
    if not sql:
        return None
    ctes = []
    for (
        alias,
        dependency,
        replacement_table,
        input_table,
    ) in _USES_DIRECTIVE_PATTERN.findall(sql):
        query = get_reference_sql(dependency or alias)
        if replacement_table:
            query = (
                f"WITH {input_table} AS (FROM {replacement_table})\nFROM (\n{query})"
            )
        ctes.append(f"{alias} AS MATERIALIZED (\n{query})")
    return f"WITH {', '.join(ctes)}\nFROM (\n{sql})" if ctes else sql


def get_omitted_columns(name: str) -> list[str]:
    """Return the columns that a job's reference SQL omits because their values are arbitrary, such as ids."""
    return _OMITS_DIRECTIVE_PATTERN.findall(_read_sql_file(name))


def _read_sql_file(name: str) -> str:
    candidates = (
        resources.files(package) / "sql" / f"{name}.sql" for package in _SQL_PACKAGES
    )
    return next(
        (path.read_text(encoding="utf-8") for path in candidates if path.is_file()), ""
    )
