"""Queries that backfill a streaming job from stored tables and return its final state."""

from pyspark.sql import DataFrame, SparkSession

from lapsewise.models.ensemble import BOOSTED
from lapsewise.models.storage import read_model
from lapsewise.sources.scratch import scratch_path
from lapsewise.sources.tables import read_table
from lapsewise.streaming.customers import (
    LapseAlertStream,
    ProfileStream,
    RiskScoreStream,
)
from lapsewise.streaming.exports import ExportIngest
from lapsewise.streaming.replay import replay_exports, replay_sales


def stream_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay historical and incremental sales and return the last-seen profiles."""
    job = ProfileStream(spark, *_new_stream_dirs(spark))
    replay_sales(read_table(spark, data_dir, "card_sales"), job, increments=2)
    replay_sales(read_table(spark, data_dir, "new_card_sales"), job, increments=1)
    return job.profile()


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all exports as files and summarize the ingested sales by month and region."""
    job = ExportIngest(spark, *_new_stream_dirs(spark))
    replay_exports(read_table(spark, data_dir, "export_files"), job)
    return job.summary()


def stream_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay incremental sales and return each customer's score, risk band and initial band."""
    job = RiskScoreStream(
        spark, *_new_stream_dirs(spark), read_model(spark, data_dir, BOOSTED)
    )
    job.start_from(read_table(spark, data_dir, "card_sales"))
    replay_sales(read_table(spark, data_dir, "new_card_sales"), job)
    return job.predictions()


def stream_lapse_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay historical sales and return the final set of lapse alerts."""
    job = LapseAlertStream(spark, *_new_stream_dirs(spark))
    replay_sales(read_table(spark, data_dir, "card_sales"), job)
    return job.alerts()


def _new_stream_dirs(spark: SparkSession) -> tuple[str, str]:
    return scratch_path(spark, "inbox"), scratch_path(spark, "stream")
