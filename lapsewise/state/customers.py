"""Per-customer state, updated incrementally without rereading earlier sales.

Values that depend on the reference time are computed on read, because they also change for
inactive customers.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.defaults import CHURN_DAYS
from lapsewise.operators import summaries
from lapsewise.operators.batching import collect_batch_numbers, partition_by_batch
from lapsewise.operators.cleaning import reference_time, filter_valid_sales
from lapsewise.operators.profiles import finalize_last_seen_profile, finalize_profile
from lapsewise.schema import CUSTOMER
from lapsewise.sources.scratch import materialize, scratch_space
from lapsewise.state.store import Merge, StateStore

HISTORY = "history"
"""The batch ID used for the initial load of the sales history."""


class SalesState(ABC):
    """Base class for state that applies raw sales batches of any size and order exactly once."""

    merges: Mapping[str, Merge]

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self.store = StateStore(spark, state_dir, self.merges)

    @abstractmethod
    def reduce(self, sales: DataFrame) -> Mapping[str, DataFrame | str | None]:
        """Aggregate valid sales into a delta per table, plus an optional ``latest_time`` to save."""

    def apply(self, batch_id: str, sales: DataFrame) -> bool:
        """Upsert the batch's customers. Return False if the batch was already applied."""
        if self.store.has_applied(batch_id):
            return False
        self._commit([batch_id], filter_valid_sales(sales))
        return True

    def apply_deliveries(
        self, deliveries: DataFrame, one_by_one: bool = False
    ) -> list[int]:
        """Apply every pending ``batch_no`` and return the batch numbers applied.

        Uses a single commit, or one commit per batch in ascending order if ``one_by_one`` is set.
        """
        batch_ids = {
            n: f"delivery-{n}" for n in collect_batch_numbers(deliveries, "batch_no")
        }
        pending = [
            n
            for n, batch_id in batch_ids.items()
            if not self.store.has_applied(batch_id)
        ]
        if not pending:
            return []
        valid_sales = filter_valid_sales(deliveries).where(
            F.col("batch_no").isin(pending)
        )
        commit_groups = [pending]
        if one_by_one and len(pending) > 1:
            valid_sales = partition_by_batch(valid_sales, "batch_no")
            commit_groups = [[n] for n in pending]
        for batch_numbers in commit_groups:
            sales = valid_sales.where(F.col("batch_no").isin(batch_numbers))
            self._commit([batch_ids[n] for n in batch_numbers], sales)
        return pending

    def _commit(self, batch_ids: list[str], sales: DataFrame) -> None:
        with scratch_space(sales.sparkSession):
            self.store.commit(*batch_ids, **self.reduce(sales))

    def _latest_sale(self) -> Column:
        if stored_ts := self.store.latest_time():
            return F.lit(stored_ts).cast("timestamp_ntz")
        return reference_time(self.store.read_unmerged("summaries"), "last_purchase_ts")


class CustomerTotals(SalesState):
    """Each customer's lifetime totals, latest attributes and delivery count.

    Sales without a ``batch_no``, such as the initial history, do not count as a delivery.
    """

    merges = {"summaries": partial(summaries.merge_summaries, counters=["batches"])}

    def reduce(self, sales: DataFrame) -> dict[str, DataFrame]:
        batch_count = (
            F.size(F.collect_set("batch_no"))
            if "batch_no" in sales.columns
            else F.lit(0)
        )
        return {
            "summaries": summaries.summarise(
                sales, batch_count.cast("bigint").alias("batches")
            )
        }

    def totals(self) -> DataFrame:
        """Return one flattened summary row per customer."""
        return summaries.flatten_summaries(self.store.read("summaries"), "batches")


class LastSeenProfiles(SalesState):
    """State for the last-seen profile: a summary and rolling-window spend per customer.

    Each batch adds its in-window spend and subtracts the spend that expires. In-window spend is
    also stored by date solely for this purpose, and a batch reads only the expiring dates.
    Sales are scanned for the summaries and the dated spend; everything else is derived from those.
    """

    merges = {
        "summaries": summaries.merge_summaries,
        "recent": summaries.merge_recent_spend,
        "spend": lambda spend: summaries.dated_spend(spend, reference_time(spend)),
    }

    def reduce(self, sales: DataFrame) -> dict[str, DataFrame | str | None]:
        is_first_batch = self.store.batch_count() == 0
        stored_ts = F.lit(None) if is_first_batch else self._latest_sale()
        new_summaries = self.store.stage("summaries", summaries.summarise(sales))
        latest_ts = F.greatest(
            stored_ts, reference_time(new_summaries, "last_purchase_ts")
        )
        one_row = sales.sparkSession.range(1, numPartitions=1)
        timestamps = one_row.select(
            stored_ts.cast("string"), latest_ts.cast("string").alias("latest")
        ).first()
        previous_ts, current_ts = (F.lit(ts).cast("timestamp_ntz") for ts in timestamps)

        new_spend = self.store.stage("spend", summaries.dated_spend(sales, current_ts))
        deltas = new_spend.select(CUSTOMER, F.col("net_amount").alias("recent_spend"))
        if not is_first_batch:
            stored_spend = self.store.read_unmerged("spend")
            deltas = deltas.union(
                summaries.expired_spend(stored_spend, previous_ts, current_ts)
            )
        return {
            "summaries": new_summaries,
            "recent": summaries.merge_recent_spend(deltas),
            "spend": new_spend,
            "latest_time": timestamps.latest,
        }

    def profile(self, churn_days: int = CHURN_DAYS) -> DataFrame:
        """Return the last-seen profile across all applied batches."""
        merged = self.store.read("summaries").join(
            self.store.read("recent"), CUSTOMER, "left"
        )
        return finalize_last_seen_profile(merged, self._latest_sale(), churn_days)


class FullProfiles(SalesState):
    """State for the full profile, with exact modes and distinct counts.

    Only the visits table grows with sales volume, and it is never re-aggregated. Visits are sorted
    by timestamp, so a refresh skips those older than both its batch and the recent window.
    """

    merges = {
        "summaries": summaries.merge_summaries,
        "regions": partial(summaries.merge_counts, keys=[CUSTOMER, "region"]),
        "calendar": summaries.merge_counts,
    }

    def reduce(self, sales: DataFrame) -> dict[str, DataFrame]:
        visits = materialize(summaries.visits(sales), "visits")
        stored_visits = self.store.read("visits") if self.store.batch_count() else None
        return {
            "summaries": summaries.summarise(sales),
            "visits": visits.sortWithinPartitions("sale_ts"),
            "regions": summaries.region_counts(sales),
            "calendar": summaries.calendar_counts(visits, stored_visits),
        }

    def profile(self, churn_days: int = CHURN_DAYS) -> DataFrame:
        """Return the full profile across all applied batches."""
        tables = map(self.store.read, ("summaries", "visits", "regions", "calendar"))
        return finalize_profile(*tables, self._latest_sale(), churn_days)
