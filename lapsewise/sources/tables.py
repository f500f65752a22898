"""Read Parquet tables from a data directory using declared schemas, and write result tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lapsewise.schema import (
    CUSTOMER,
    MODEL_FEATURES,
    SALE_FIELDS,
    SALES,
    TREE_NODES,
    ColumnTypes,
    to_ddl,
)

TABLES: dict[str, ColumnTypes] = {
    "card_sales": SALES,
    "new_card_sales": {**SALES, "batch_no": "int"},
    "export_files": {"file_id": "bigint", "file_name": "string", "content": "binary"},
    "large_export_blocks": {
        "block_id": "bigint",
        "file_id": "bigint",
        "block_no": "bigint",
        "content": "binary",
    },
    "raw_sale_rows": {
        "line_no": "bigint",
        **{field.header.lower(): "string" for field in SALE_FIELDS},
    },
    "outside_scores": {
        "run_id": "bigint",
        "scored_at": "timestamp_ntz",
        CUSTOMER: "string",
        "score": "double",
    },
    "tree_nodes": TREE_NODES,
    "model_features": MODEL_FEATURES,
    "category_levels": {"source_column": "string", "level_value": "string"},
    "known_customers": {CUSTOMER: "string"},
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the table's Parquet path within the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(to_ddl(TABLES[table_name])).parquet(
        table_path(data_dir, table_name)
    )


def save_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, overwriting any existing data, and read it back."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
