"""Load sales from raw text, quarantining rejected files and malformed values."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.execution import run_concurrently
from lapsewise.functions.parsing import (
    ISO_DATES,
    STORE_DATES,
    SECOND_PRECISION_TIMES,
    timestamp_pattern,
)
from lapsewise.operators import export_records
from lapsewise.operators.cleaning import has_date_and_card
from lapsewise.operators.sale_fields import (
    malformed_values,
    select_sale_fields,
    parse_sale_fields,
)
from lapsewise.schema import SALE_COLUMNS
from lapsewise.sources.export_files import list_export_files, spool_exports
from lapsewise.sources.export_pieces import (
    OVERSIZED_RECORD,
    UNCLOSED_QUOTE,
    read_chunks,
)
from lapsewise.sources.scratch import materialize
from lapsewise.sources.tables import save_table

log = logging.getLogger(__name__)

ACCEPTED = "accepted"
BAD_VALUES = "bad_values"
MISSING_COLUMNS = "missing_columns"
NO_VALID_ROWS = "no_valid_rows"

Exports = str | DataFrame
"""A CSV file path, directory or glob; a DataFrame of ``file_id`` and ``content`` holding whole
files or, with ``block_no``, file blocks; or a file listing from ``sources.export_files``."""


@dataclass(frozen=True)
class LoadRules:
    """Parsing and validation options for exports.

    A malformed value rejects its whole file, unless ``lenient`` is set to replace it with null.
    A record longer than ``max_record_bytes`` also rejects its file. With ``require_sales``, the
    load fails if there are no valid sales. ``range_bytes`` is the approximate number of bytes a
    task reads at a time and does not affect the results.
    """

    date_formats: Sequence[str] = ISO_DATES
    lenient: bool = False
    time_formats: Sequence[str] = SECOND_PRECISION_TIMES
    require_sales: bool = False
    range_bytes: int = 2 * 2**20
    max_record_bytes: int = 128 * 2**20

    def __post_init__(self) -> None:
        if not 0 < self.range_bytes <= self.max_record_bytes:
            raise ValueError(
                "range_bytes must be positive and at most max_record_bytes"
            )
        for date_format in self.date_formats:
            timestamp_pattern(date_format, self.time_formats)


STRICT_RULES = LoadRules()


class UnusableInputError(ValueError):
    """Raised when the input contains no valid sales. ``status`` holds the reason code."""

    def __init__(
        self,
        status: str = NO_VALID_ROWS,
        reason: str = "No sale has both a date and a card",
    ) -> None:
        super().__init__(f"Unusable input ({status}). {reason}")
        self.status = status


class ExportLoadResult(NamedTuple):
    """Sales from the accepted files and a load report with one row per file."""

    sales: DataFrame
    report: DataFrame


class LenientLoadResult(NamedTuple):
    """Parsed sales and the number of rows dropped for a missing date or card."""

    sales: DataFrame
    dropped_rows: int


def load_exports(
    spark: SparkSession,
    exports: Exports,
    quarantine_dir: str,
    rules: LoadRules = STRICT_RULES,
) -> ExportLoadResult:
    """Parse each export once and load the rows that have a date and card from accepted files.

    Writes two tables to ``quarantine_dir``: ``rejected_files``, with each rejection reason, and
    ``bad_values``, with each value's file, record, column and raw text. A load that raises
    ``UnusableInputError`` leaves them unchanged and writes to the ``failed_load`` subdirectory.
    """
    records = materialize(
        _parse_and_validate_records(spark, exports, rules), "export-records"
    )
    report = _build_load_report(records, rules)
    load_failed = rules.require_sales and report.where("loaded_records > 0").isEmpty()
    if load_failed:
        quarantine_dir += "/failed_load"
    bad_values = malformed_values(
        records.where("is_bad"), ["file_id", "file_name", "record"]
    )
    rejected_df, _ = run_concurrently(
        spark,
        [
            partial(
                save_table,
                _get_rejected_files(report),
                f"{quarantine_dir}/rejected_files",
            ),
            partial(save_table, bad_values, f"{quarantine_dir}/bad_values"),
        ],
    )
    if rejection := rejected_df.first():
        message = (
            f"Rejected {rejection.file_name}: {rejection.reason}. See {quarantine_dir}"
        )
        if load_failed:
            raise UnusableInputError(rejection.status, message)
        log.warning(message)
    elif load_failed:
        raise UnusableInputError()
    sales = records.where(has_date_and_card()).join(rejected_df, "file_id", "left_anti")
    return ExportLoadResult(
        sales.select("file_id", *SALE_COLUMNS), report.drop("missing_columns")
    )


def load_leniently(
    raw_df: DataFrame, output_dir: str, date_formats: Sequence[str] = STORE_DATES
) -> LenientLoadResult:
    """Parse raw string rows keyed by ``line_no``, replacing malformed values with null.

    Writes the ``sales`` and ``quarantine/bad_values`` tables to ``output_dir``.
    """
    selected_df = select_sale_fields(raw_df, keep=["line_no"])
    parsed_df = materialize(parse_sale_fields(selected_df, date_formats), "typed-rows")
    valid_df = parsed_df.where(has_date_and_card()).select(
        *selected_df.columns,
        F.array_join("malformed.column_name", ",").alias("malformed_fields"),
    )
    bad_values = malformed_values(parsed_df, ["line_no"])
    sales, _, dropped_count = run_concurrently(
        raw_df.sparkSession,
        [
            partial(save_table, valid_df, f"{output_dir}/sales"),
            partial(save_table, bad_values, f"{output_dir}/quarantine/bad_values"),
            parsed_df.where(~has_date_and_card()).count,
        ],
    )
    log.info("Dropped %d rows without date or card", dropped_count)
    return LenientLoadResult(sales, dropped_count)


def _parse_and_validate_records(
    spark: SparkSession, exports: Exports, rules: LoadRules
) -> DataFrame:
    """Parse export records, keeping the raw text of only the malformed ones for quarantine."""
    if isinstance(exports, str):
        exports = list_export_files(spark, exports)
    elif "content" in exports.columns:
        exports = spool_exports(exports)
    chunks = read_chunks(exports, rules.range_bytes, rules.max_record_bytes)
    raw_df = export_records.parse_raw_records(chunks)
    record = F.col("record")
    is_bad = F.size("malformed") > 0
    return parse_sale_fields(
        raw_df, rules.date_formats, rules.time_formats
    ).withColumns(
        {
            "is_record": record.isNotNull(),
            "is_bad": is_bad,
            "record": F.when(is_bad, record),
        }
    )


def _build_load_report(records: DataFrame, rules: LoadRules) -> DataFrame:
    has_valid_schema = F.col("missing_columns") == ""
    counts = {
        "records": F.count_if("is_record"),
        "bad_records": F.count_if("is_bad"),
        "dropped_records": F.count_if(
            F.col("is_record") & ~F.col("is_bad") & ~has_date_and_card()
        ),
    }
    is_accepted = (
        has_valid_schema
        if rules.lenient
        else has_valid_schema & (counts["bad_records"] == 0)
    )
    status = (
        F.when(is_accepted, ACCEPTED)
        .when(has_valid_schema, BAD_VALUES)
        .otherwise(MISSING_COLUMNS)
    )
    return records.groupBy("file_id", "file_name", "missing_columns").agg(
        F.coalesce(F.max("fault"), status).alias("status"),
        *(
            F.when(has_valid_schema, count).alias(name)
            for name, count in counts.items()
        ),
        F.when(is_accepted, F.count_if(has_date_and_card()))
        .otherwise(0)
        .alias("loaded_records"),
    )


def _get_rejected_files(report: DataFrame) -> DataFrame:
    status = F.col("status")
    reason = (
        F.when(status == UNCLOSED_QUOTE, "A quoted field is never closed")
        .when(status == OVERSIZED_RECORD, "A record is too long")
        .when(status == BAD_VALUES, F.format_string("Bad records: %d", "bad_records"))
        .otherwise(F.format_string("Missing columns: %s", "missing_columns"))
    )
    rejected_df = report.where(status != ACCEPTED)
    return rejected_df.select("file_id", "file_name", "status", reason.alias("reason"))
