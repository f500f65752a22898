"""Tests for lenient parsing of raw sales strings into typed columns."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lapsewise.functions.parsing import MISSING_TOKENS, STORE_DATES, parse_timestamp
from lapsewise.jobs.load import load_leniently
from lapsewise.operators.sale_fields import select_sale_fields
from lapsewise.plans import ingest
from lapsewise.schema import SALE_COLUMNS, SALE_FIELDS
from lapsewise.sources.tables import read_table, table_path
from tests import brute_force
from tests.odd_tables import write_parquet_tables
from tests.support import assert_same_rows, get_data_dir

RAW_COLUMNS = [field.header.lower() for field in SALE_FIELDS]

# Synthetic test values, many of them intentionally malformed.
DATES = [
    *(
        "2024-02-29",
        "29/02/2024",
        "20240229",
        " 2023-09-03 00:30:00 ",
        "20230903T00:00:00",
    ),
    *(
        "0001-01-01",
        "1582-10-10",
        "9999-12-31 23:59:59",
        "0000-01-01",
        "2023-02-29",
        "31/04/2024",
    ),
    *(
        "2024-05",
        "45123",
        "2024-1-5",
        "2024-01-05 24:00:00",
        "2024-01-05 23:59:60",
        "2024-13-01",
    ),
    *(
        "2024-01-05 10:00",
        "2024-01-05  10:00:00",
        "2024-01-05T10:00:00Z",
        "2024-01-05\n",
        " ",
    ),
    *(
        "２０２４-01-05",
        "\t2024-01-05",
        "2024-01-05t10:00:00",
        "now",
        " NA",
        None,
        *MISSING_TOKENS,
    ),
]
NUMBERS = [
    *(
        "1",
        " +1.50 ",
        "-.5",
        "5.",
        "1E+3",
        "1e-3",
        "0.00005",
        "-0.00005",
        "0.000049",
        "007",
    ),
    *(
        "99999999999999.9999",
        "99999999999999.99995",
        "1e14",
        "1e308",
        "1e309",
        "0e999",
        "-0",
    ),
    *(
        "1e-999999999",
        "0." + "3" * 60,
        "0" * 60 + "1",
        "1" + "0" * 50 + "e-50",
        "12,5",
        "$199",
    ),
    *(
        "Null",
        "1 2",
        ".",
        "+",
        "e5",
        "1e",
        "1d",
        "1f",
        "0x10",
        "Infinity",
        "1_000",
        "１",
        "1\n",
    ),
    *(" ", "\t1", None, *MISSING_TOKENS),
]


@pytest.fixture(scope="module", params=["odd", "sample"])
def folder(request, spark, tmp_path_factory):
    if request.param == "sample":
        return get_data_dir("sf0.01")
    records = [[date, " 1", "NA ", "7", *["1"] * 6] for date in DATES]
    records += [
        ["20240105", n, n, customer_id, *[n] * 6]
        for n in NUMBERS
        for customer_id in ("007", "NULL")
    ]
    rows = [
        {"line_no": line_no, **dict(zip(RAW_COLUMNS, values))}
        for line_no, values in enumerate(records)
    ]
    return write_parquet_tables(tmp_path_factory.mktemp("raw"), {"raw_sale_rows": rows})


@pytest.fixture
def raw_rows(folder):
    return pq.read_table(table_path(folder, "raw_sale_rows")).to_pylist()


def test_dates_are_parsed_or_flagged_as_missing_or_malformed(spark, folder, raw_rows):
    expected = []
    for row in raw_rows:
        raw_date = row["fch_fecha"] or ""
        sale_ts, date_format = brute_force.parse_date(raw_date, STORE_DATES) or (
            None,
            None,
        )
        status = (
            "parsed"
            if sale_ts
            else "missing" if raw_date in MISSING_TOKENS else "malformed"
        )
        parsed = {"sale_ts": sale_ts, "date_format": date_format, "status": status}
        expected.append({"line_no": row["line_no"], **parsed})
    assert_same_rows(ingest.parse_sale_dates(spark, folder), expected)


@pytest.mark.parametrize("ansi", [True, False])
def test_malformed_values_are_nulled_flagged_and_quarantined(
    spark, set_conf, ansi, folder, raw_rows, tmp_path
):
    set_conf("spark.sql.ansi.enabled", ansi)
    expected_sales, expected_quarantine = [], []
    for row in raw_rows:
        row_key = {"line_no": row["line_no"]}
        parsed, malformed = brute_force.parse_record(
            [row[c] for c in RAW_COLUMNS], STORE_DATES
        )
        expected_quarantine += [
            {**row_key, "column_name": c, "raw_value": v} for c, v in malformed.items()
        ]
        if None not in (parsed["sale_ts"], parsed["customer_id"]):
            expected_sales.append(
                {**row_key, **parsed, "malformed_fields": ",".join(malformed)}
            )

    result = load_leniently(read_table(spark, folder, "raw_sale_rows"), str(tmp_path))

    assert_same_rows(result.sales, expected_sales)
    assert_same_rows(
        pq.read_table(tmp_path / "quarantine" / "bad_values"), expected_quarantine
    )
    assert result.dropped_rows == len(raw_rows) - len(expected_sales)
    assert_same_rows(ingest.lenient_typed_load(spark, folder), expected_sales)


def test_selects_first_column_matching_each_normalized_header(spark):
    headers = [
        "extra.column",
        *(f" {name} " for name in reversed(RAW_COLUMNS)),
        "REGION",
    ]
    raw_df = spark.range(1).select(*(F.lit(name) for name in headers)).toDF(*headers)

    selected_df = select_sale_fields(raw_df)

    assert selected_df.first().asDict() == {
        c: f" {header} " for c, header in zip(SALE_COLUMNS, RAW_COLUMNS)
    }


def test_missing_columns_are_listed_in_error(spark):
    raw_df = spark.range(1).select(
        *(F.lit("").alias(name) for name in RAW_COLUMNS[:-2])
    )
    with pytest.raises(ValueError, match="MNT_VENTA_NETA, TICKETS"):
        select_sale_fields(raw_df)


def test_incomplete_date_format_is_rejected(spark):
    with pytest.raises(ValueError, match="yyyy, MM and dd"):
        parse_timestamp(F.lit("2024-05"), ["yyyy-MM"])
