"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfspark.schemas import TableSchema


def _to_arrow_table(schema: TableSchema | str, rows: Iterable[dict]) -> pa.Table:
    ddl = schema if isinstance(schema, str) else schema.ddl
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(ddl)))


def make_df(
    spark: SparkSession, schema: TableSchema | str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from the given rows; missing keys become null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def save(path: Path, schema: TableSchema | str, rows: Iterable[dict]) -> str:
    """Write the rows to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)
    return str(path)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows of a DataFrame as dicts."""
    return [row.asDict(recursive=True) for row in df.collect()]


def query_duckdb(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as conn:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            conn.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
        result = conn.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns and rows are equal within floating-point tolerance, ignoring order."""
    actual, expected = (
        _sort_rows(rows if isinstance(rows, list) else collect_dicts(rows))
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert (
            row.keys() == expected_row.keys()
        ), f"columns differ: {row.keys() ^ expected_row.keys()}"
        differences = {
            col: (row[col], expected_row[col])
            for col in row
            if not _values_match(row[col], expected_row[col])
        }
        assert not differences, f"{differences} in {row}"


def roc_auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute the fraction of correctly ranked positive-negative pairs; ties count as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def physical_plan(df: DataFrame) -> str:
    """Return the ``explain`` output, which shows the final plan once ``df`` has been collected."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian product, nested loop join or row-wise Python UDF."""
    plan = physical_plan(df)
    for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan, f"the plan has a {operator}"


def _sort_rows(rows: list[dict]) -> list[dict]:
    def sort_key(row: dict) -> tuple[str, str]:
        values = [row[name] for name in sorted(row)]
        exact = [value for value in values if not isinstance(value, float)]
        return repr(exact), repr(
            [round(value, 6) for value in values if isinstance(value, float)]
        )

    normalized_rows = [
        {
            name: int(value.timestamp()) if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        for row in rows
    ]
    return sorted(normalized_rows, key=sort_key)


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected
