"""Parse raw sale fields into typed columns, distinguishing missing from malformed values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions import parsing
from lapsewise.schema import MONEY, SALE_COLUMNS, SALE_FIELDS, SaleField

_PARSED_FIELDS = [field for field in SALE_FIELDS if field.type != "string"]


def select_sale_fields(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ten sale fields by export header, ignoring case and surrounding whitespace.

    Uses the first column when a header is duplicated. Raises ``ValueError`` listing any missing
    headers.
    """
    headers = [name.strip().upper() for name in raw.columns]
    missing = sorted(
        field.header for field in SALE_FIELDS if field.header not in headers
    )
    if missing:
        raise ValueError(f"The sales lack the columns {', '.join(missing)}")
    indices = [raw.columns.index(name) for name in keep]
    indices += [headers.index(field.header) for field in SALE_FIELDS]
    indexed = raw.toDF(*(f"column_{index}" for index in range(len(headers))))
    return indexed.select(*(indexed[index] for index in indices)).toDF(
        *keep, *SALE_COLUMNS
    )


def parse_sale_fields(
    raw: DataFrame,
    date_formats: Sequence[str],
    time_formats: Sequence[str] = parsing.SECOND_PRECISION_TIMES,
) -> DataFrame:
    """Parse the ten raw fields into their schema types. Missing and malformed values become null.

    Adds a ``malformed`` array with the ``column_name`` and ``raw_value`` of each malformed value.
    """
    parsed = {
        field.name: _parse(field, date_formats, time_formats)
        for field in _PARSED_FIELDS
    }
    typed_sales = (
        raw.withColumns(
            {name: parsing.null_if_missing(F.col(name)) for name in SALE_COLUMNS}
        )
        .withColumns(
            {f"raw_{field.name}": F.col(field.name) for field in _PARSED_FIELDS}
        )
        .withColumns(parsed)
    )
    errors = [
        F.when(
            F.col(f"raw_{field.name}").isNotNull() & F.col(field.name).isNull(),
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.col(f"raw_{field.name}").alias("raw_value"),
            ),
        )
        for field in _PARSED_FIELDS
    ]
    return typed_sales.select(
        *raw.columns, F.array_compact(F.array(*errors)).alias("malformed")
    )


def malformed_values(typed_sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per malformed value, with the key columns that identify its source row."""
    return typed_sales.select(*keys, F.inline("malformed"))


def classify_dates(
    raw: DataFrame, keys: Sequence[str], date_formats: Sequence[str]
) -> DataFrame:
    """Parse ``sale_ts`` and report the matched date format and parse status."""
    text = F.col("text")
    is_parsed = F.col("sale_ts").isNotNull()
    status = (
        F.when(text.isNull(), "missing")
        .when(is_parsed, "parsed")
        .otherwise("malformed")
    )
    return (
        raw.select(*keys, parsing.null_if_missing(F.col("sale_ts")).alias("text"))
        .withColumn("sale_ts", parsing.parse_timestamp(text, date_formats))
        .select(
            *keys,
            "sale_ts",
            F.when(is_parsed, parsing.matching_date_format(text, date_formats)).alias(
                "date_format"
            ),
            status.alias("status"),
        )
    )


def _parse(
    field: SaleField, date_formats: Sequence[str], time_formats: Sequence[str]
) -> Column:
    text = F.col(field.name)
    if field.type == "timestamp_ntz":
        return parsing.parse_timestamp(text, date_formats, time_formats)
    return (
        parsing.parse_amount(text)
        if field.type == MONEY
        else parsing.parse_number(text)
    )
