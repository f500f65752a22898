"""Helpers for building small inputs and comparing results."""

import csv
import math
import os
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewise.schema import SALES, ColumnTypes, to_ddl

Rows = DataFrame | pa.Table | list[dict]

NOW = datetime(2024, 6, 30)

# Mimic query plans for large data: disable partition coalescing and automatic broadcast joins.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    # Parquet statistics exclude NaN, so DuckDB would wrongly infer that a column contains none.
    connection = duckdb.connect(
        config={"disabled_optimizers": "statistics_propagation"}
    )
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def make_arrow_table(rows: Iterable[Mapping], schema: ColumnTypes) -> pa.Table:
    """Build an Arrow table from rows, filling missing columns with null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
    )


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: ColumnTypes
) -> DataFrame:
    """Build a DataFrame from rows, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(rows, schema), to_ddl(schema))


def make_sale(
    card_id: str | None, days_ago: float | None, net: str | int | None = 10, **fields
) -> dict:
    """Build a sale record dated ``days_ago`` days before ``NOW``."""
    return {
        "customer_id": card_id,
        "sale_ts": None if days_ago is None else NOW - timedelta(days=days_ago),
        "net_amount": None if net is None else Decimal(net),
        **fields,
    }


def make_sales_df(
    spark: SparkSession, sales: Iterable[Mapping], schema: ColumnTypes = SALES
) -> DataFrame:
    """Build a sales DataFrame, defaulting ``seq`` to each row's position in the input."""
    return make_df(
        spark, ({"seq": seq, **row} for seq, row in enumerate(sales)), schema
    )


def make_scored_df(
    spark: SparkSession, runs: Mapping[int, tuple[list, list]]
) -> DataFrame:
    """Build a DataFrame of scored rows from each run's labels and scores."""
    rows = (
        {"run_id": run_id, "churned": label, "score": score}
        for run_id, (labels, scores) in runs.items()
        for label, score in zip(labels, scores, strict=True)
    )
    return make_df(
        spark, rows, {"run_id": "bigint", "churned": "int", "score": "double"}
    )


def as_dicts(rows: Rows) -> list[dict]:
    """Return the rows of a DataFrame, Arrow table or list as a list of dicts."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else rows


def index_by_key(rows: Rows, *key_cols: str) -> dict:
    """Index rows by the given key columns, asserting that each key is unique."""
    rows = as_dicts(rows)
    rows_by_key = {
        row[key_cols[0]] if len(key_cols) == 1 else tuple(map(row.get, key_cols)): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_cols} is not unique"
    return rows_by_key


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    actual, expected = (
        sorted(as_dicts(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        rows_match = list(got) == list(wanted) and all(
            map(_values_match, got.values(), wanted.values())
        )
        assert rows_match, f"{got} != {wanted}"


def read_csv_parts(csv_dir: Path) -> list[list[list[str]]]:
    """Read each CSV file in ``csv_dir`` without Spark, asserting that it starts with a BOM."""
    parts = []
    for path in sorted(csv_dir.glob("*.csv")):
        assert path.read_bytes().startswith(b"\xef\xbb\xbf")
        with path.open(encoding="utf-8-sig", newline="") as file:
            parts.append(list(csv.reader(file)))
    assert parts, f"{csv_dir} holds no CSV file"
    return parts


def read_csv_rows(csv_dir: Path) -> list[dict[str, str]]:
    """Read the data rows of all CSV files in ``csv_dir`` as dicts keyed by column name."""
    return [
        dict(zip(part[0], row, strict=True))
        for part in read_csv_parts(csv_dir)
        for row in part[1:]
    ]


def _sort_key(row: dict) -> tuple:
    non_float_key = tuple(
        "" if isinstance(value, float) else repr(value) for value in row.values()
    )
    return non_float_key, tuple(
        f"{value + 0.0:.6e}" for value in row.values() if isinstance(value, float)
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return got == wanted
