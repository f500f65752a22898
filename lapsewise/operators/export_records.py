"""Parse raw CSV export bytes into records, resolving fields by header name.

Exports arrive as *chunks* from ``sources.export_pieces``. A typical file is a single chunk. Large
files are split into several so that no task has to hold the whole file in memory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions import csv_text
from lapsewise.operators.joins import join_lookup
from lapsewise.schema import SALE_FIELDS
from lapsewise.sources.scratch import materialize

REQUIRED_HEADERS = sorted(field.header for field in SALE_FIELDS)


def detect_encodings(files: DataFrame) -> DataFrame:
    """Detect each file's encoding from its full content and return it with the decoded text."""
    content = F.col("content")
    is_utf8 = csv_text.is_utf8(content)
    return files.withColumn("text", csv_text.decode_file(content)).select(
        "file_id",
        F.when(is_utf8, csv_text.UTF_8).otherwise(csv_text.LATIN_1).alias("encoding"),
        (is_utf8 & csv_text.has_bom(content)).alias("had_bom"),
        F.octet_length(content).cast("bigint").alias("byte_count"),
        F.length("text").cast("bigint").alias("char_count"),
        "text",
    )


def validate_headers(files: DataFrame) -> DataFrame:
    """Validate each file's header against the required columns, without parsing its records."""
    header = csv_text.first_record(csv_text.decode_file(F.col("content")))
    headers = (
        files.select("file_id", header.alias("header"))
        .withColumn("written", _header_fields(F.col("header")))
        .withColumn("names", F.transform("written", csv_text.tidy_header))
        .withColumn("missing", _missing_headers(F.col("names")))
    )
    changed_names = F.filter(
        "written", lambda name, index: name != F.col("names")[index]
    )
    matched_count = len(REQUIRED_HEADERS) - F.size("missing")
    return headers.select(
        "file_id",
        F.size("names").alias("column_count"),
        F.size(changed_names).alias("tidied_count"),
        (F.size("names") - matched_count).alias("ignored_count"),
        F.array_join("missing", ",").alias("missing_columns"),
        (F.size("missing") == 0).alias("header_ok"),
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find non-empty files that are byte-identical to a file with a lower ID.

    Digests are shuffled instead of file contents, and each duplicate is matched only to the first
    file rather than pairwise.
    """
    digests = materialize(
        files.where(F.octet_length("content") > 0).select(
            "file_id", "file_name", F.sha2("content", 256).alias("digest")
        ),
        "digests",
    )
    duplicate_digests = (
        digests.groupBy("digest")
        .agg(F.min("file_id").alias("first_file_id"), F.count("*").alias("times_sent"))
        .where(F.col("times_sent") > 1)
    )
    duplicates = join_lookup(digests, duplicate_digests, "digest").drop("digest")
    return duplicates.where(F.col("file_id") != F.col("first_file_id"))


def parse_raw_records(chunks: DataFrame) -> DataFrame:
    """Parse chunks into one row per ``record``, with the ten sale fields as string columns.

    A chunk with no records, or whose file has a ``fault`` or ``missing_columns``, produces one row
    with a null ``record``, so that every file can still be accounted for.
    """
    names = F.col("names")
    positions = {
        f"{field.name}_at": (F.array_position(names, field.header) - 1).cast("int")
        for field in SALE_FIELDS
    }
    with_positions = (
        _split_chunks(chunks)
        .withColumn(
            "names", F.transform(_header_fields(F.col("header")), csv_text.tidy_header)
        )
        .withColumns(
            {"missing_columns": F.array_join(_missing_headers(names), ","), **positions}
        )
    )

    file_columns = ["file_id", "file_name", "fault", "missing_columns"]
    parsable = F.when(F.col("missing_columns") == "", F.col("records"))
    return (
        with_positions.select(
            *file_columns, *positions, F.explode_outer(parsable).alias("record")
        )
        .withColumn("fields", csv_text.split_fields(F.col("record")))
        .select(
            *file_columns,
            "record",
            *(
                F.get("fields", f"{field.name}_at").alias(field.name)
                for field in SALE_FIELDS
            ),
        )
    )


def _split_chunks(chunks: DataFrame) -> DataFrame:
    """Decode each chunk into its file's ``header`` and its own data ``records``."""
    header, is_utf8 = F.col("header"), F.col("utf8")
    lines = csv_text.split_records(csv_text.decode(F.col("content"), is_utf8))
    decoded_header = csv_text.first_record(csv_text.decode(header, is_utf8))
    return chunks.withColumn("lines", lines).withColumns(
        {
            "header": F.coalesce(decoded_header, F.get("lines", 0)),
            "records": F.slice(
                "lines", F.when(header.isNull(), 2).otherwise(1), F.size("lines")
            ),
        }
    )


def _header_fields(header: Column) -> Column:
    return F.coalesce(csv_text.split_fields(header), F.array())


def _missing_headers(names: Column) -> Column:
    return F.array_except(F.lit(REQUIRED_HEADERS), names)
