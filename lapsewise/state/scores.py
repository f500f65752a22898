"""The current score for each customer, updated incrementally with each scoring run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.defaults import RISK_CUTS
from lapsewise.functions.risk import RiskCuts, risk_band
from lapsewise.operators.score_runs import get_latest_scores
from lapsewise.schema import CUSTOMER
from lapsewise.state.store import StateStore

_PRECEDENCE = ("run_id", "scored_at", "score")
_STATE_SCHEMA = f"{CUSTOMER} string, run_id bigint, scored_at timestamp_ntz, score double, runs bigint"


class CurrentScores:
    """Each customer's score from the latest run that scored them. Runs can arrive in any order."""

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self._spark = spark
        self.store = StateStore(spark, state_dir, {"scores": _merge_latest_scores})

    def apply(self, run_id: int, scores: DataFrame) -> bool:
        """Upsert the scores for ``run_id``. Return False if the run was already applied."""
        run_scores = get_latest_scores(scores.where(F.col("run_id") == run_id))
        updates = run_scores.withColumn("runs", F.lit(1).cast("bigint"))
        return self.store.commit(f"run-{run_id}", scores=updates)

    def scores(self, thresholds: RiskCuts = RISK_CUTS) -> DataFrame:
        """Return each customer's current score, risk band and number of scoring runs."""
        risk = risk_band(F.col("score"), thresholds).alias("risk")
        if self.store.batch_count():
            stored_scores = self.store.read("scores")
        else:
            stored_scores = self._spark.createDataFrame([], _STATE_SCHEMA)
        return stored_scores.select(CUSTOMER, *_PRECEDENCE, risk, "runs")


def _merge_latest_scores(scores: DataFrame) -> DataFrame:
    return (
        scores.groupBy(CUSTOMER)
        .agg(F.max(F.struct(*_PRECEDENCE)).alias("winner"), F.sum("runs").alias("runs"))
        .select(CUSTOMER, "winner.*", "runs")
    )
