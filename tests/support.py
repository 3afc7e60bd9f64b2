"""Shared test helpers for building input tables and comparing results."""

import math
import os
import tempfile
import tomllib
import uuid
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickloom.sources.schemas import SCHEMAS
from clickloom.streaming.backfill import get_feed_dir, read_input_streams
from clickloom.streaming.job import StreamingJob

RESULT_SHAPES = tomllib.loads(
    Path(__file__).with_name("result_shapes.toml").read_text()
)

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def get_sample_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def in_session(spark: SparkSession) -> None:
    """Set ``spark`` as the active session in a new thread."""
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.toArrow()
    plans = df._jdf.queryExecution().executedPlan().toString()
    return plans.rsplit("\n+- == Initial Plan ==", 1)[0]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    # By default DuckDB would spill into the working directory.
    spill_dir = f"{tempfile.gettempdir()}/duckdb-{uuid.uuid4().hex}"
    connection = duckdb.connect(config={"temp_directory": spill_dir})
    connection.execute("set timezone = 'UTC'")
    for table in SCHEMAS:
        connection.execute(f"create view {table} as from '{data_dir}/{table}.parquet'")
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def to_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the given input table's schema. Omitted columns are null."""
    rows = list(rows)
    unknown_columns = {column for row in rows for column in row} - set(SCHEMAS[table])
    assert not unknown_columns, f"{table} has no columns {unknown_columns}"
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in SCHEMAS[table].items()}
    )
    return pa.Table.from_pylist(rows, schema)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table as Parquet and return the directory. Omitted tables are empty."""
    assert set(tables) <= set(SCHEMAS)
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            to_arrow_table(table, tables.get(table, ())), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


def feed_and_run_job(job: StreamingJob, **tables: Iterable[Mapping]) -> list[tuple]:
    """Write one file per input feed, process all available data, and return the job's result."""
    for name in job.inputs:
        feed_dir = Path(get_feed_dir(job, name))
        feed_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow_table(name, tables.get(name, ())),
            feed_dir / f"{uuid.uuid4()}.parquet",
        )
    job.catch_up(*read_input_streams(job))
    return collect_sorted_rows(job.result())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert rows are equal in any order, comparing floats to nine decimal places or digits."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        matches = row == expected_row or (
            len(row) == len(expected_row) and all(map(_values_match, row, expected_row))
        )
        assert (
            matches
        ), f"got {row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_shape(job: str, df: DataFrame, rows: list[tuple]) -> None:
    """Check a job's output schema and key uniqueness, where declared in ``RESULT_SHAPES``."""
    shape = RESULT_SHAPES.get(job, {})
    if "columns" in shape:
        expected_schema = StructType.fromDDL(shape["columns"])
        assert df.dtypes == [
            (field.name, field.dataType.simpleString()) for field in expected_schema
        ]
    if "key" in shape:
        key_indices = [
            df.columns.index(name.strip()) for name in shape["key"].split(",")
        ]
        assert len(
            {repr([row[index] for index in key_indices]) for row in rows}
        ) == len(rows)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str, job: str = "") -> int:
    """Assert that column names and rows match the DuckDB result, and return the row count."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.execute(sql).fetchall()
        expected_columns = [column[0] for column in connection.description]
    assert (
        df.columns == expected_columns
    ), f"got columns {df.columns}, expected {expected_columns}"
    rows = collect_sorted_rows(df)
    assert_same_rows(rows, expected)
    assert_shape(job, df, rows)
    return len(expected)


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1.5e-9)
    return ours == theirs


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)
