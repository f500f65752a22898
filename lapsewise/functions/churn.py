"""Column expressions for the churn label and derived customer features."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsewise.functions.dates import days

DAYS_PER_MONTH = 30.0

# Added to the denominator to avoid division by zero for customers with no prior spend.
SPEND_EPSILON = 1e-6


def churn_flag(recency_days: Column, churn_days: int | Column) -> Column:
    """Return 1 if the days since the last purchase strictly exceed the threshold, else 0."""
    return (recency_days > churn_days).cast("int")


def churn_timestamp(last_purchase: Column, churn_days: int) -> Column:
    """Return the earliest timestamp at which an inactive customer counts as churned."""
    return last_purchase + days(churn_days + 1)


def is_recent(sale_ts: Column, reference_ts: Column, recent_days: int) -> Column:
    """Check whether a sale is in the recent-spend window. The window start is exclusive."""
    return sale_ts > reference_ts - days(recent_days)


def monthly_frequency(tickets: Column, tenure_days: Column) -> Column:
    """Return receipts per month, adding a month of tenure to smooth the rate for new customers."""
    return tickets / (tenure_days / DAYS_PER_MONTH + 1)


def avg_ticket(net_total: Column, tickets: Column) -> Column:
    """Return net spend per receipt, or 0 if the receipt count is not positive."""
    return F.when(tickets > 0, net_total.cast("double") / tickets).otherwise(0.0)


def spend_change(prior_spend: Column, recent_spend: Column) -> Column:
    """Return the unclipped relative change from total prior spend to recent spend."""
    difference = (recent_spend - prior_spend).cast("double")
    return difference / (prior_spend.cast("double") + SPEND_EPSILON)
