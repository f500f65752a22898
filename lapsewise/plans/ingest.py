"""Queries that validate, parse and clean incoming sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.functions.parsing import STORE_DATES
from lapsewise.jobs.load import load_exports, load_leniently
from lapsewise.operators.cleaning import validation_summary, with_calendar_columns
from lapsewise.operators.export_records import (
    validate_headers,
    detect_encodings,
    find_duplicate_files,
)
from lapsewise.operators.sale_fields import classify_dates, select_sale_fields
from lapsewise.plans.inputs import resolve_output_dir, read_valid_history
from lapsewise.sources.export_files import write_export_files
from lapsewise.sources.scratch import scratch_path
from lapsewise.sources.tables import read_table, save_table


def export_encoding_detect(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each export's detected encoding and decoded text, and write a UTF-8 copy."""
    decoded_df = detect_encodings(read_table(spark, data_dir, "export_files"))
    utf8_df = decoded_df.withColumn("content", F.col("text").cast("binary"))
    write_export_files(utf8_df, f"{resolve_output_dir(spark, output_dir)}/utf8")
    return decoded_df


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export's header against the ten required columns."""
    return validate_headers(read_table(spark, data_dir, "export_files"))


def export_load_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a strict load, write the quarantine and return each export's status and record counts."""
    files_df = read_table(spark, data_dir, "export_files")
    return load_exports(
        spark, files_df, f"{resolve_output_dir(spark, output_dir)}/quarantine"
    ).report


def resent_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find byte-identical duplicates of earlier exports. Loading them double-counts their sales."""
    return find_duplicate_files(read_table(spark, data_dir, "export_files"))


def load_clean_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract archived exports to a staging directory and load them into a typed sales table."""
    output_dir = resolve_output_dir(spark, output_dir)
    staging_dir = scratch_path(spark, "exports")
    write_export_files(read_table(spark, data_dir, "export_files"), staging_dir)
    load_result = load_exports(spark, staging_dir, f"{output_dir}/quarantine")
    return save_table(load_result.sales, f"{output_dir}/sales")


def load_large_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load exports uploaded in blocks into a typed sales table, using parallel tasks."""
    output_dir = resolve_output_dir(spark, output_dir)
    blocks_df = read_table(spark, data_dir, "large_export_blocks")
    load_result = load_exports(spark, blocks_df, f"{output_dir}/quarantine")
    return save_table(load_result.sales, f"{output_dir}/sales")


def parse_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's date in its store's format, or report why parsing failed."""
    raw_df = select_sale_fields(
        read_table(spark, data_dir, "raw_sale_rows"), keep=["line_no"]
    )
    return classify_dates(raw_df, ["line_no"], STORE_DATES)


def lenient_typed_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw rows into typed sales. Malformed values are nulled, flagged and quarantined."""
    raw_df = read_table(spark, data_dir, "raw_sale_rows")
    return load_leniently(raw_df, resolve_output_dir(spark, output_dir)).sales


def clean_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the valid sales with added month, weekday and recency flag columns."""
    cleaned_df = with_calendar_columns(read_valid_history(spark, data_dir))
    return save_table(
        cleaned_df, f"{resolve_output_dir(spark, output_dir)}/clean_sales"
    )


def sales_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row data quality summary of the sales history, for review before a run."""
    return validation_summary(read_table(spark, data_dir, "card_sales"))
