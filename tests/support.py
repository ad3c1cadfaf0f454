"""Test helpers for comparing results and writing small tables."""

from __future__ import annotations

import inspect
import math
import os
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.java_gateway import ensure_callback_server_started
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from clinicflow.sources import schemas


def run_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[dict[tuple, Future]]:
    """Run a module's selected test cases in a thread pool, since small jobs leave most cores idle."""
    ensure_callback_server_started(
        request.getfixturevalue("spark").sparkContext._gateway
    )
    param_names = list(inspect.signature(run_case).parameters)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    cases = [tuple(params[name] for name in param_names) for params in selected_params]
    with ThreadPoolExecutor(5) as pool:
        yield {case: pool.submit(run_case, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


def supplied(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def create_arrow_table(rows: Sequence[tuple], columns: str) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema or table name. Naive timestamps are UTC."""
    schema = to_arrow_schema(
        schemas.to_struct_type(schemas.TABLE_SCHEMAS.get(columns, columns))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark: SparkSession, rows: Sequence[tuple], columns: str) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(rows, columns), schemas.TABLE_SCHEMAS.get(columns, columns)
    )


def write_tables(folder: Path, **rows_by_table: Sequence[tuple]) -> str:
    """Write a Parquet export for every table, leaving unspecified tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in schemas.TABLE_SCHEMAS:
        table = create_arrow_table(rows_by_table.get(table_name, []), table_name)
        pq.write_table(table, folder / f"{table_name}.parquet")
    return str(folder)


@cache
def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in schemas.TABLE_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table_name)
        return pa.table(connection.sql(sql).arrow())


def get_query_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain()``."""
    return df._jdf.queryExecution().simpleString()


def capture_write_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Return a list that collects the query plan of each subsequent Parquet write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect and sort rows, comparing float columns last because they may differ slightly."""
    table = _to_arrow(result)

    def sort_key(row: tuple) -> list[tuple]:
        values = sorted(zip(is_float, range(len(row)), row))
        return [(value is not None, value) for _, _, value in values]

    is_float = [pa.types.is_floating(data_type) for data_type in table.schema.types]
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=sort_key)


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types, f"{actual.schema.types}"
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for got, wanted in zip(actual_rows, expected_rows):
        assert all(map(_values_match, got, wanted)), f"{got} should be {wanted}"
    assert len(actual_rows) == len(expected_rows), f"{len(actual_rows)} rows"


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    assert_results_equal(actual, run_sql(sql, data_dir))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
