"""Streaming jobs that update profiles, risk scores and lapse alerts as sales arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.defaults import CHURN_DAYS, RISK_CUTS
from lapsewise.functions.risk import RiskCuts, parse_risk_cuts
from lapsewise.models.ensemble import TreeModel
from lapsewise.operators.campaigns import with_risk
from lapsewise.schema import CUSTOMER, LABEL, PROBABILITY
from lapsewise.sources.versions import VersionedDirectory
from lapsewise.state.alerts import LapseAlerts
from lapsewise.state.customers import HISTORY, LastSeenProfiles
from lapsewise.streaming.job import InboxJob


class ProfileStream(InboxJob):
    """Publishes the last-seen profile as a new version of ``profile`` after each micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        job_dir: str,
        churn_days: int = CHURN_DAYS,
    ) -> None:
        super().__init__(spark, inbox, job_dir)
        self._churn_days = churn_days
        self._state = LastSeenProfiles(spark, f"{job_dir}/state")
        self._profile = VersionedDirectory(spark, f"{job_dir}/profile")

    def process(self, batch_df: DataFrame, epoch_id: int) -> None:
        self._state.apply(_batch_id(epoch_id), batch_df)
        self._profile.write_table(self._state.profile(self._churn_days))

    def profile(self) -> DataFrame:
        """Return the latest published profile."""
        return self._profile.read_table()


class RiskScoreStream(InboxJob):
    """Publishes every customer's score and risk band as a new version of ``predictions``.

    All customers are rescored after each micro-batch, since recency also changes for inactive ones.
    Call ``start_from`` before the first micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        job_dir: str,
        model: TreeModel,
        thresholds: RiskCuts = RISK_CUTS,
        churn_days: int = CHURN_DAYS,
    ) -> None:
        super().__init__(spark, inbox, job_dir)
        self._model = model
        self._cuts = parse_risk_cuts(thresholds)
        self._churn_days = churn_days
        self._state = LastSeenProfiles(spark, f"{job_dir}/state")
        self._initial = VersionedDirectory(spark, f"{job_dir}/initial_predictions")
        self._predictions = VersionedDirectory(spark, f"{job_dir}/predictions")

    def start_from(self, history: DataFrame) -> None:
        """Load the sales history and score it. Has no effect once an increment has followed."""
        if self._state.store.batch_count() <= 1:
            self._state.apply(HISTORY, history)
            self._initial.write_table(self._score_everyone())
            self._predictions.write_table(self._initial.read_table())

    def process(self, batch_df: DataFrame, epoch_id: int) -> None:
        if not self._state.store.has_applied(HISTORY):
            raise RuntimeError(
                "Load the sales history with start_from before following the inbox"
            )
        self._state.apply(_batch_id(epoch_id), batch_df)
        self._predictions.write_table(self._score_everyone())

    def predictions(self) -> DataFrame:
        """Return the published predictions with the initial risk band from the history alone."""
        initial = self._initial.read_table()
        return (
            self._predictions.read_table()
            .join(
                initial.select(CUSTOMER, F.col("risk").alias("initial_risk")),
                CUSTOMER,
                "left",
            )
            .select(
                CUSTOMER, PROBABILITY, "risk", "initial_risk", "recency_days", LABEL
            )
        )

    def _score_everyone(self) -> DataFrame:
        scored = self._model.score(
            self._model.encode(self._state.profile(self._churn_days))
        )
        predictions = with_risk(scored, self._cuts)
        return predictions.select(CUSTOMER, PROBABILITY, "risk", "recency_days", LABEL)


class LapseAlertStream(InboxJob):
    """Opens, closes and withdraws lapse alerts after each micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        job_dir: str,
        churn_days: int = CHURN_DAYS,
    ) -> None:
        super().__init__(spark, inbox, job_dir)
        self._state = LapseAlerts(spark, f"{job_dir}/state", churn_days)

    def process(self, batch_df: DataFrame, epoch_id: int) -> None:
        self._state.apply(_batch_id(epoch_id), batch_df)

    def alerts(self) -> DataFrame:
        """Return the open and closed alerts."""
        return self._state.alerts()


def _batch_id(epoch_id: int) -> str:
    return f"increment-{epoch_id}"
