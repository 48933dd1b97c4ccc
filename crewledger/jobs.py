"""Job discovery and loading of the reference SQL that defines each job's expected output."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from crewledger import plans, streaming

Job = Callable[..., DataFrame]

_SHARED_SQL_DIR = Path(plans.__file__).parent / "sql"
_USES_PATTERN = re.compile(r"^ *-- uses: (.+)\n", re.MULTILINE)


def get_all_jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs, keyed by name."""
    return discover_jobs(plans, streaming)


def discover_jobs(*packages: ModuleType) -> dict[str, Job]:
    """Return the packages' public functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    jobs = {}
    for package in packages:
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, func in inspect.getmembers(module, inspect.isfunction):
                is_public_definition = (
                    func.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_definition and list(inspect.signature(func).parameters)[
                    :2
                ] == ["spark", "data_dir"]:
                    jobs[name] = func
    return jobs


def load_reference_sql(job: Job) -> str | None:
    """Load the job's DuckDB reference query, or return None if it has none.

    The query is stored in ``sql/<job>.sql`` next to the job's module and reproduces the job's default output from
    the source tables. It is used to verify the job, so it favours readability over performance.
    """
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return (
        add_shared_definitions(path.read_text(encoding="utf-8"))
        if path.exists()
        else None
    )


def add_shared_definitions(query: str) -> str:
    """Prepend the shared CTEs from ``plans/sql`` that are listed in the query's ``-- uses:`` line."""
    ctes = ",\n".join(
        f"{name} AS (\n{cte_sql})"
        for name, cte_sql in _resolve_definitions(query).items()
    )
    return (
        _USES_PATTERN.sub("", f"WITH {ctes}\nSELECT * FROM (\n{query})")
        if ctes
        else query
    )


def _resolve_definitions(query: str) -> dict[str, str]:
    """Recursively resolve the shared CTEs a query uses and return them in dependency order."""
    ctes: dict[str, str] = {}
    for names in _USES_PATTERN.findall(query):
        for name in names.split(", "):
            cte_sql = (_SHARED_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
            ctes |= {**_resolve_definitions(cte_sql), name: cte_sql}
    return ctes
