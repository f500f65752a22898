"""Lapse alerts: opened on inactivity, closed on return, withdrawn if invalidated by a late sale."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.defaults import CHURN_DAYS
from lapsewise.functions.churn import churn_timestamp
from lapsewise.operators.cleaning import reference_time, filter_valid_sales
from lapsewise.operators.gaps import active_periods, find_lapses, merge_periods
from lapsewise.schema import CUSTOMER
from lapsewise.sources.scratch import materialize
from lapsewise.state.store import StateStore

OPEN = "open"
CLOSED = "closed"
WITHDRAWN = "withdrawn"

_ALERT_KEY = [CUSTOMER, "last_sale_ts"]


class LapseAlerts:
    """A persistent table with one alert per inactivity gap longer than the churn threshold.

    Each batch re-evaluates only its own customers and those whose inactivity crosses the threshold
    as the reference time advances. Only changed alerts are written.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, churn_days: int = CHURN_DAYS
    ) -> None:
        self._churn_days = churn_days
        merge_fns = {"periods": merge_periods, "alerts": _current_alerts}
        self.store = StateStore(
            spark, state_dir, merge_fns, settings={"churn_days": churn_days}
        )

    def apply(self, batch_id: str, sales: DataFrame) -> bool:
        """Apply a batch of raw sales, however late. Return False if it was already applied."""
        if self.store.has_applied(batch_id):
            return False
        batch_count = self.store.batch_count()
        new_periods = materialize(
            active_periods(filter_valid_sales(sales), self._churn_days), "periods"
        )
        changes = (
            self._changes(new_periods)
            if batch_count
            else self._alerts_in(new_periods, new_periods)
        )
        return self.store.commit(
            batch_id,
            periods=new_periods,
            alerts=changes.withColumn("revision", F.lit(batch_count)),
        )

    def alerts(self) -> DataFrame:
        """Return the open and closed alerts. ``returned_ts`` is null for open alerts."""
        alert_ts = churn_timestamp(F.col("last_sale_ts"), self._churn_days).alias(
            "alert_ts"
        )
        return self.store.read("alerts").select(*_ALERT_KEY, alert_ts, "returned_ts")

    def _changes(self, new_periods: DataFrame) -> DataFrame:
        stored_periods = self.store.read_unmerged("periods")
        all_periods = stored_periods.unionByName(new_periods)
        churn_ts = churn_timestamp(F.col("last_sale_ts"), self._churn_days)
        lapse_candidates = stored_periods.where(
            (churn_ts > reference_time(stored_periods, "last_sale_ts"))
            & (churn_ts <= reference_time(new_periods, "last_sale_ts"))
        )
        affected_customers = (
            new_periods.unionByName(lapse_candidates).select(CUSTOMER).distinct()
        )

        affected_periods = merge_periods(
            all_periods.join(affected_customers, CUSTOMER, "left_semi")
        )
        recomputed_alerts = self._alerts_in(affected_periods, all_periods)
        stored_alerts = _current_alerts(
            self.store.read_unmerged("alerts").join(
                affected_customers, CUSTOMER, "left_semi"
            )
        ).select(*_ALERT_KEY, F.struct("returned_ts", "status").alias("stored"))
        return (
            recomputed_alerts.join(stored_alerts, _ALERT_KEY, "full")
            .where(~F.struct("returned_ts", "status").eqNullSafe(F.col("stored")))
            .drop("stored")
            .fillna({"status": WITHDRAWN})
        )

    def _alerts_in(self, periods: DataFrame, all_periods: DataFrame) -> DataFrame:
        reference_ts = reference_time(all_periods, "last_sale_ts")
        status = (
            F.when(F.col("returned_ts").isNull(), OPEN)
            .otherwise(CLOSED)
            .alias("status")
        )
        lapses = find_lapses(periods, reference_ts, self._churn_days)
        return lapses.select(*_ALERT_KEY, "returned_ts", status)


def _current_alerts(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy(*_ALERT_KEY)
        .agg(F.max(F.struct("revision", "returned_ts", "status")).alias("latest"))
        .select(*_ALERT_KEY, "latest.*")
        .where(F.col("status") != WITHDRAWN)
    )
