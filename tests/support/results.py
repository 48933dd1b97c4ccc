"""Helpers for comparing results as multisets of tuples, and a fault-injecting warehouse."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from crewledger import layout
from crewledger.jobs import Job, load_reference_sql, add_shared_definitions
from crewledger.sources.tables import SCHEMAS
from crewledger.sources.warehouse import Warehouse

INJECTED_FAILURE_MESSAGE = "planned breakdown"


def as_multiset(rows: DataFrame | Iterable) -> Counter:
    """Return the rows as a multiset, with floats rounded to ten significant digits."""
    return Counter(
        map(_normalise_value, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def values(df: DataFrame, column: str) -> list:
    """Collect the values of a column in ascending order."""
    return [row[0] for row in df.select(column).orderBy(column).collect()]


def run_sql(query: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the source tables and shared definitions, and return its columns and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(add_shared_definitions(query))
        return result.columns, result.fetchall()


def expected_rows(job: Job, data_dir: str | Path) -> Counter:
    """Return the result of the job's reference SQL as a multiset."""
    return as_multiset(run_sql(load_reference_sql(job), data_dir)[1])


def prefetch_results(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[Callable]:
    """Call ``run_case`` concurrently with the parameters of each selected test that uses the calling fixture.

    On tiny tables, stage overhead dominates a job's runtime. Yields a function that returns the result for the
    given test parameters.
    """
    cases = [
        test.callspec.params
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    executor = ThreadPoolExecutor(max_workers=6)
    futures = {
        frozenset(case.items()): executor.submit(run_case, **case) for case in cases
    }
    yield lambda **case: futures[frozenset(case.items())].result()
    executor.shutdown(cancel_futures=True)


def stored_tables(warehouse: Warehouse, *layers: str) -> dict[str, Counter]:
    """Return the table contents of the given layers (all by default), excluding columns that vary between runs."""
    contents = {}
    for table in layout.ALL_TABLES:
        if (not layers or table.layer in layers) and warehouse.exists(table):
            df = warehouse.read(table)
            timestamp_columns = [
                column for column, dtype in df.dtypes if dtype == "timestamp"
            ]
            contents[str(table)] = as_multiset(df.drop("batch_id", *timestamp_columns))
    return contents


class FaultInjectingWarehouse(Warehouse):
    """A warehouse that fails the first write to each table, after the files are written but before the commit."""

    def __init__(self, *args):
        super().__init__(*args)
        self.broken = set()

    def _commit(self, table, marker):
        if (table, marker.adds) not in self.broken:
            self.broken.add((table, marker.adds))
            raise InterruptedError(INJECTED_FAILURE_MESSAGE)
        super()._commit(table, marker)

    def run_to_the_end(self, job: Job, data_dir: str, **options) -> DataFrame:
        """Run the job to completion, retrying after each injected failure."""
        while True:
            try:
                return job(self.spark, data_dir, warehouse=self, **options)
            except (InterruptedError, StreamingQueryException) as error:
                if INJECTED_FAILURE_MESSAGE not in str(error):
                    raise


def _normalise_value(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, dict):
        value = value.values()
    elif not isinstance(value, list | tuple):
        return value
    return tuple(map(_normalise_value, value))
