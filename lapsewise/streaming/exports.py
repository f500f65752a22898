"""A streaming job that loads CSV exports as they arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from lapsewise.execution import run_concurrently
from lapsewise.functions.aggregates import total
from lapsewise.functions.dates import month_start
from lapsewise.jobs.load import STRICT_RULES, LoadRules, load_exports
from lapsewise.schema import CUSTOMER, SALE_FIELDS, ColumnTypes, to_ddl
from lapsewise.sources.export_files import list_unstreamed_files, stream_export_files
from lapsewise.sources.filesystem import SharedPath
from lapsewise.sources.tables import save_table
from lapsewise.streaming.job import InboxJob

_LOADED_SALES_SCHEMA = {"file_id": "bigint"} | {
    field.name: field.type for field in SALE_FIELDS
}
_QUARANTINE_SCHEMA = {
    "file_id": "bigint",
    "file_name": "string",
    "status": "string",
    "reason": "string",
}


class ExportIngest(InboxJob):
    """Appends valid rows of accepted files to ``sales`` and routes rejects to ``quarantine``.

    ``report`` has one row per file. Each micro-batch writes one partition of all three outputs,
    which is overwritten on replay. Only paths are streamed, so files can be any size. Empty and
    hidden files, which the file source skips, are ingested with the next micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        job_dir: str,
        rules: LoadRules = STRICT_RULES,
    ) -> None:
        super().__init__(spark, inbox, job_dir)
        self._rules = rules
        # By default, Spark runs one listing task per new file and scans only 32 files per task.
        parallelism = str(spark.sparkContext.defaultParallelism)
        self.settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
            "spark.sql.files.openCostInBytes": "8k",
        }

    def source(self, reader: DataStreamReader) -> DataFrame:
        return stream_export_files(reader, self.inbox)

    def process(self, batch_df: DataFrame, epoch_id: int) -> None:
        report = self._increments(
            "report", {"file_id": "bigint", "increment": "bigint"}
        )
        processed_files = report.where(F.col("increment") < epoch_id)
        files = list_unstreamed_files(self.spark, self.inbox).union(batch_df)
        new_files = files.dropDuplicates(["file_id"]).join(
            processed_files, "file_id", "left_anti"
        )
        partition = f"increment={epoch_id}"
        result = load_exports(
            self.spark, new_files, f"{self.home}/quarantine/{partition}", self._rules
        )
        run_concurrently(
            self.spark,
            [
                partial(save_table, result.sales, f"{self.home}/sales/{partition}"),
                partial(save_table, result.report, f"{self.home}/report/{partition}"),
            ],
        )

    def sales(self) -> DataFrame:
        """Return all sales loaded so far."""
        return self._increments("sales", _LOADED_SALES_SCHEMA)

    def rejected_files(self) -> DataFrame:
        """Return the quarantined files with their rejection reasons."""
        return self._increments("quarantine", _QUARANTINE_SCHEMA, "/*/rejected_files")

    def summary(self) -> DataFrame:
        """Aggregate loaded sales by month and region, to reconcile with the stores' own figures."""
        return (
            self.sales()
            .groupBy(month_start(F.col("sale_ts")).alias("sale_month"), "region")
            .agg(
                F.count("*").alias("sale_rows"),
                F.count_distinct("file_id").alias("files"),
                F.count_distinct(CUSTOMER).alias("customers"),
                total("net_amount").cast("double").alias("net_total"),
            )
        )

    def _increments(
        self, table: str, schema: ColumnTypes, subpath: str = ""
    ) -> DataFrame:
        if not SharedPath(self.spark, f"{self.home}/{table}").exists():
            return self.spark.createDataFrame([], to_ddl(schema)).limit(0)
        df = self.spark.read.schema(to_ddl(schema)).parquet(
            f"{self.home}/{table}{subpath}"
        )
        return df.select(*schema)
