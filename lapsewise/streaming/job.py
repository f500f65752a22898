"""Base class for streaming jobs with a file source, checkpointing and idempotent micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from lapsewise.execution import tuned
from lapsewise.schema import SALES, to_ddl
from lapsewise.sources.scratch import scratch_space

# By default, Spark skips files last modified more than a week before the newest file.
_MAX_FILE_AGE = "36500d"


class InboxJob(ABC):
    """Streams new files from ``inbox``, storing checkpoints, state and output under ``job_dir``.

    After a restart, Spark replays an unfinished micro-batch with the same epoch ID. Jobs key their
    writes by that ID, so each file is applied exactly once. There is no watermark: lifetime totals
    never expire, so late data is never dropped.
    """

    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, inbox: str, job_dir: str) -> None:
        self.spark = spark
        self.inbox = inbox
        self.home = job_dir

    def source(self, reader: DataStreamReader) -> DataFrame:
        """Return the source stream. Defaults to Parquet files of raw sales."""
        return reader.schema(to_ddl(SALES)).parquet(self.inbox)

    @abstractmethod
    def process(self, batch_df: DataFrame, epoch_id: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint. Trigger every ``interval``, or stop once caught up if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.source(self.spark.readStream.option("maxFileAge", _MAX_FILE_AGE))
            .writeStream.foreachBatch(self._process_tidily)
            .option("checkpointLocation", f"{self.home}/progress")
            .trigger(**trigger)
            .start()
        )

    def run(self, interval: str | None = None) -> None:
        """Start the query with the job's performance settings and wait for it to terminate."""
        with tuned(self.spark, self.settings):
            self.start(interval).awaitTermination()

    def _process_tidily(self, batch_df: DataFrame, epoch_id: int) -> None:
        with scratch_space(self.spark):
            self.process(batch_df, epoch_id)
