"""Backfill a streaming job by replaying a stored table in arrival order."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from lapsewise.operators.batching import split_into_batches
from lapsewise.schema import SALES
from lapsewise.sources.export_files import write_export_files
from lapsewise.streaming.job import InboxJob

INCREMENTS = 3


def replay_sales(sales: DataFrame, job: InboxJob, increments: int = INCREMENTS) -> None:
    """Replay all sales through the job's inbox as Parquet files."""

    def write_batch(batch_df: DataFrame, inbox: str) -> None:
        batch_df.write.mode("append").parquet(inbox)

    _replay(
        split_into_batches(sales.select(*SALES), "seq", increments), write_batch, job
    )


def replay_exports(
    files: DataFrame, job: InboxJob, increments: int = INCREMENTS
) -> None:
    """Replay all archived exports through the job's inbox as CSV files."""
    _replay(split_into_batches(files, "file_id", increments), write_export_files, job)


def _replay(
    batches: list[DataFrame],
    write_batch: Callable[[DataFrame, str], None],
    job: InboxJob,
) -> None:
    """Write each batch to the inbox, then run the job from its checkpoint until caught up."""
    for batch_df in batches:
        write_batch(batch_df, job.inbox)
        job.run()
