"""Shared test helpers."""

import bz2
import math
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.types import StructType

from wikisift.schemas import TABLE_SCHEMAS
from wikisift.sources import filesystem


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def stop_at_commit(number):
    """Inject and expect a failure at a job's nth commit, after its data is written but before it is recorded."""
    original_publish = filesystem.publish_text
    call_counter = count(1)

    def publish_or_fail(*args):
        if next(call_counter) >= number:
            raise RuntimeError("stopped by the test")
        original_publish(*args)

    with patch.object(filesystem, "publish_text", publish_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def table(spark, name, rows):
    """Create a DataFrame from dicts using the named table's schema. Missing columns default to null."""
    columns = StructType.fromDDL(TABLE_SCHEMAS[name]).names
    values = [tuple(row.get(column) for column in columns) for row in rows]
    return spark.createDataFrame(values, TABLE_SCHEMAS[name])


def sorted_rows(rows):
    def sort_key(row):
        return [
            (v is None, float(f"{v:.6f}") if isinstance(v, float) else v) for v in row
        ]

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted((tuple(row) for row in rows), key=sort_key)


def assert_rows_equal(actual, expected):
    """Assert that the rows match in any order, including duplicates. Floats are compared to nine significant digits."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            use_tolerance = isinstance(a, float) and b is not None
            assert (
                math.isclose(a, b, abs_tol=1e-12) if use_tolerance else a == b
            ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(data_dir, sql):
    """Run ``sql`` in DuckDB against the standard tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(result_df, data_dir, sql):
    expected_columns, expected_rows = run_sql(data_dir, sql)
    assert result_df.columns == expected_columns
    assert_rows_equal(result_df, expected_rows)


def page(title, page_id=1, text="", timestamp="2024-11-30T08:15:00Z", extra=""):
    """Build a ``<page>`` XML record. Arguments are inserted verbatim, without escaping."""
    revision = (
        f"<id>{page_id}0</id><timestamp>{timestamp}</timestamp><text>{text}</text>"
    )
    return f"<page><title>{title}</title><id>{page_id}</id>{extra}<revision>{revision}</revision></page>"


def write_chunk(dump_dir, name, records):
    Path(dump_dir).mkdir(exist_ok=True)
    content = "\n".join(["<pages>", *records, "</pages>"])
    (Path(dump_dir) / f"{name}.xml.bz2").write_bytes(bz2.compress(content.encode(), 1))
    return str(dump_dir)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def parquet_writes():
    """Capture the DataFrames written as Parquet within the ``with`` block."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_write):
        yield written_dfs


def collect_shuffle_stats(df):
    """Run the shuffles in ``df`` with AQE disabled and return each one's columns and per-partition row counts."""

    def iter_exchange_stats(node):
        if node.nodeName() == "Exchange":
            partitions = node.execute().toJavaRDD().glom().collect()
            yield list(node.schema().names()), [
                partition.size() for partition in partitions
            ]
        children = node.children()
        for index in range(children.size()):
            yield from iter_exchange_stats(children.apply(index))

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return list(
            iter_exchange_stats(df.select("*")._jdf.queryExecution().executedPlan())
        )
