"""Test helpers for writing small input tables and comparing results."""

from __future__ import annotations

import datetime
import itertools
import math
import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from frostline.catalog import get_sql_definitions
from frostline.sources.files import HadoopDirectory
from frostline.sources.schemas import INPUTS
from frostline.sources.tables import Table

NOON_EPOCH_SECONDS = 1747051200


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input schema, filling omitted columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUTS[table_name]))


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows), INPUTS[table_name])


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Append one Parquet file to each given table under ``data_dir`` and return the directory path."""
    for table_name, rows in tables.items():
        table_dir = data_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows),
            table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
        )
    return str(data_dir)


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def readings(*rows: Mapping, first_id: int = 1) -> list[dict]:
    """Build telemetry rows for one healthy truck at ten-second intervals, with ``rows`` overriding the defaults."""
    defaults = {
        "device_id": "a",
        "temp_c": 4.0,
        "humidity": 50.0,
        "ml_shock_prediction": "false",
        "ml_road_surface": "Smooth",
        "ml_spoilage_risk": "false",
        "latitude": 47.0,
        "longitude": 8.0,
        "ingested_at": "2025-05-12T12:00:00Z",
        "processed_at": "2025-05-12T12:00:10",
    }
    return [
        {
            **defaults,
            "reading_id": reading_id,
            "timestamp": NOON_EPOCH_SECONDS + 10 * reading_id,
            **row,
        }
        for reading_id, row in enumerate(rows, start=first_id)
    ]


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as tuples, normalizing timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats may differ by ``tolerance``."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected_rows = sorted(
        (tuple(map(_normalize_value, row)) for row in expected), key=_row_sort_key
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            _is_close(*pair, tolerance) for pair in zip(actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` has the same column names, types and rows as a DuckDB query over ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in INPUTS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {table_name} AS SELECT * FROM read_parquet('{files}')"
                )
        expected = pa.table(connection.sql(sql))
    actual = df.toArrow()
    assert _get_schema_signature(actual) == _get_schema_signature(expected)
    assert_rows_equal(collect_rows(actual), collect_rows(expected), tolerance)


def assert_matches_job_sql(df: DataFrame, job_name: str, data_dir: str) -> None:
    """Assert that a job's output matches the result of its SQL definition."""
    assert_matches_sql(df, get_sql_definitions()[job_name], data_dir)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stop_after_writes(count: int) -> Iterator[None]:
    """Simulate a process crash after a job commits ``count`` table parts."""
    original_rename = HadoopDirectory.rename
    commit_counter = itertools.count(1)

    def commit_or_fail(directory: HadoopDirectory, name: str, new_name: str) -> None:
        commit_number = next(commit_counter)
        if commit_number <= count:
            original_rename(directory, name, new_name)
        if commit_number >= count:
            raise InterruptedError("stopped by the test")

    with mock.patch.object(HadoopDirectory, "rename", commit_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def wait_until(condition: Callable[[], bool], timeout_seconds: float = 120) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)


def read_output_table(spark: SparkSession, path: Path | str) -> DataFrame:
    """Read a plain Parquet table written by a job."""
    return Table(spark, str(path)).read()


def _get_schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _normalize_type_name(field.type)) for field in table.schema]


def _normalize_type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type_name(data_type.value_type)}"
    return str(data_type).split("[")[0].removeprefix("large_")


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return value


def _row_sort_key(row: Sequence) -> tuple:
    non_float_key = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_key, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
