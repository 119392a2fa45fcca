"""Helpers for building input tables and comparing results."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from filmframe.operators.pages import URL_SUFFIXES
from filmframe.runtime import create_small_df
from filmframe.schemas import INPUT_TABLES

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def write_inputs(folder, **rows_by_table):
    """Write all input tables to ``folder`` from lists of dicts. Missing keys become null; omitted tables are empty."""
    for name, schema in INPUT_TABLES.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def make_input_df(spark, table_name, rows):
    """Create a DataFrame with an input table's schema from a list of dicts."""
    schema = INPUT_TABLES[table_name]
    return create_small_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def read_pandas(folder, table_name):
    """Read a Parquet table into pandas without using Spark."""
    return pd.read_parquet(f"{folder}/{table_name}.parquet")


def read_rows(folder, table_name):
    """Read a Parquet table as a list of dicts without using Spark."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def read_title_ids(folder, table_name):
    """Return a table's title IDs, ordered by its first column."""
    pdf = read_pandas(folder, table_name)
    return pdf.sort_values(pdf.columns[0]).title_id.tolist()


def make_page_fetch(page_id, title_id, kind, html="", status=200, minute=None):
    """Build a synthetic fetch record. Its timestamp increases with ``page_id`` unless ``minute`` is given."""
    return {
        "page_id": page_id,
        "title_id": title_id,
        "url": f"https://films.example/title/{title_id}/{URL_SUFFIXES.get(kind, kind)}",
        "fetched_at": datetime(2024, 10, 1)
        + timedelta(minutes=page_id if minute is None else minute),
        "status": status,
        "html": html,
    }


def apply_column_function(spark, function, values, data_type="string"):
    """Apply a column function to ``values`` and return the results in input order."""
    df = create_small_df(
        spark, list(enumerate(values)), f"place int, value {data_type}"
    ).repartition(2)
    return [
        result
        for _, result in sorted(df.select("place", function(col("value"))).collect())
    ]


def collect_by_key(df, *key_cols):
    """Collect rows as dicts indexed by ``key_cols``, asserting that the key is unique."""
    rows = [row.asDict() for row in df.collect()]
    rows_by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def index_by_row_id(df):
    """Return a Spark or pandas DataFrame as a pandas DataFrame indexed and sorted by ``row_id``."""
    pdf = df if isinstance(df, pd.DataFrame) else df.toArrow().to_pandas()
    return pdf.set_index("row_id", verify_integrity=True).sort_index()


def _sort_key(row):
    exact_values = [
        (value is None, value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return repr(exact_values), repr(
        [f"{value:.6g}" if isinstance(value, float) else value for value in row]
    )


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring row order and comparing floats with a tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(a, float) and isinstance(b, float)
            assert (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
                if both_floats
                else a == b
            ), (a, b, actual_row, expected_row)


@contextmanager
def _connect_duckdb(folder):
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        yield conn


def run_duckdb_query(sql, folder):
    """Run ``sql`` in DuckDB against the tables in ``folder`` and return a pandas DataFrame."""
    with _connect_duckdb(folder) as conn:
        return conn.sql(sql).df()


def assert_matches_sql(df, sql, folder):
    """Assert that column names, types and rows match DuckDB's result for ``sql`` on the tables in ``folder``."""
    with _connect_duckdb(folder) as conn:
        expected = conn.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
        assert_same_rows([tuple(row) for row in df.collect()], expected.fetchall())


def get_physical_plan(df):
    """Return the output of ``explain("formatted")`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
