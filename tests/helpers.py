"""Helpers for writing small input tables and comparing results."""

import io
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from matchframe import settings
from matchframe.definitions import build_standalone_query, get_sql_definition
from matchframe.schemas import INPUT_TABLE_SCHEMAS

# Force large-scale code paths on small tables: disable broadcasts and split skewed keys.
LARGE_SCALE_CONF = {
    settings.MIN_SLICE_ROWS.key: 1,
    settings.MIN_CELL_PAIRS.key: 20,
    settings.BROADCAST_BYTES.key: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class SimulatedCrash(Exception):
    """Raised to simulate a crash at a chosen point."""


def stop(*_):
    raise SimulatedCrash


def append_rows(data_dir, table_name, rows):
    """Append rows to an input table as a new Parquet file. Missing columns are written as null."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in INPUT_TABLE_SCHEMAS[table_name].items()
        }
    )
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"part-{file_index:03d}.parquet",
    )


def write_tables(data_dir, tables):
    """Write each table as two files and return the data directory."""
    for table_name, rows in tables.items():
        append_rows(data_dir, table_name, rows[0::2])
        append_rows(data_dir, table_name, rows[1::2])
    return str(data_dir)


def run_sql(data_dir, query):
    """Run a DuckDB query over a data directory, expanding the shorthands used in the SQL definitions."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table_name in INPUT_TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_pattern)).create_view(table_name)
        return connection.sql(build_standalone_query(query)).to_arrow_table()


@contextmanager
def session_settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def submit_selected_jobs(request, run_job):
    """Call `run_job` for the `job` of each selected test that uses the requesting fixture; return futures by job.

    On small tables, query planning dominates the runtime, so several jobs run concurrently.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            job: pool.submit(run_job, job)
            for job in dict.fromkeys(test.callspec.params["job"] for test in tests)
        }


def get_physical_plan(df):
    """Return the physical plan as text. After an action, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def plans_run(spark):
    """Yield a list that is populated on exit with the physical plan of each query run in the `with` block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        execution_list = status_store.executionsList()
        return {
            execution.executionId(): execution
            for execution in map(execution_list.apply, range(execution_list.size()))
        }

    last_execution_id = max(get_executions(), default=-1)
    yield plans
    executions = get_executions()
    assert (
        min(executions) <= last_execution_id + 1
    ), "Spark has forgotten some of the queries"
    plans += [
        execution.physicalPlanDescription()
        for execution_id, execution in executions.items()
        if execution_id > last_execution_id
    ]


def get_bytes_read(spark):
    """Return the total bytes a local session has read from files, excluding shuffle reads."""
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


def collect_sorted_tuples(df):
    """Collect a DataFrame as a sorted list of tuples."""
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


def assert_matches_definition(result_df, job, data_dir):
    assert_same_table(result_df.toArrow(), run_sql(data_dir, get_sql_definition(job)))


def assert_same_table(actual, expected):
    """Assert that column names, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual = _strip_timezones(actual)
    expected = _strip_timezones(expected)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            columns = zip(actual.column_names, actual_row, expected_row)
            differences = {
                name: (a, b) for name, a, b in columns if not _is_close(a, b)
            }
            assert not differences, f"in the row that begins {expected_row[:3]}"


def _strip_timezones(table):
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _column_types(table):
    def describe_type(dtype):
        return (
            [describe_type(dtype.value_type)] if pa.types.is_list(dtype) else str(dtype)
        )

    return [(field.name, describe_type(field.type)) for field in table.schema]


def _sorted_rows(table):
    rows = zip(*(column.to_pylist() for column in table.columns))
    non_double_indices = [
        i for i, field in enumerate(table.schema) if "double" not in str(field.type)
    ]
    return sorted(rows, key=lambda row: _sort_key(row[i] for i in non_double_indices))


def _sort_key(values):
    return [(0,) if value is None else (1, value) for value in values]


def _is_close(a, b):
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
