"""Recency, frequency and monetary (RFM) grades, relative to all customers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.defaults import CHURN_DAYS
from lapsewise.functions.aggregates import total
from lapsewise.functions.churn import churn_flag
from lapsewise.operators.labels import purchase_spans
from lapsewise.operators.ordering import running_sum, with_running_aggregates
from lapsewise.schema import CUSTOMER, LABEL, MONEY_TOTAL
from lapsewise.sources.scratch import materialize

RFM_GRADES = 5


def compute_rfm_grades(sales: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Grade each customer's recency, frequency and spend from 1 to 5 by percentile rank.

    Exact ranks of the distinct values give four thresholds per measure. Comparing customers with
    these thresholds avoids a skewed join on values that most of them share.
    """
    spans = purchase_spans(
        sales,
        total("tickets").alias("total_tickets"),
        total("net_amount").alias("net_total"),
    )
    customers = materialize(
        spans.select(CUSTOMER, "recency_days", "total_tickets", "net_total"), "rfm"
    )
    sort_keys = {
        "recency_grade": _sort_key(number=-F.col("recency_days")),
        "frequency_grade": _sort_key(number=F.col("total_tickets")),
        "monetary_grade": _sort_key(amount=F.col("net_total")),
    }
    thresholds = _grade_thresholds(customers, sort_keys)
    grades = {
        name: 1
        + sum((key > F.col("bars")[name][i]).cast("int") for i in range(RFM_GRADES - 1))
        for name, key in sort_keys.items()
    }
    return (
        customers.withColumn("bars", thresholds)
        .select(
            CUSTOMER,
            "recency_days",
            "total_tickets",
            F.col("net_total").cast("double"),
            churn_flag(F.col("recency_days"), churn_days).alias(LABEL),
            *(grade.alias(name) for name, grade in grades.items()),
        )
        .withColumn(
            "segment", F.concat(*(F.col(name).cast("string") for name in grades))
        )
    )


def _sort_key(number: Column | int = 0, amount: Column | int = 0) -> Column:
    """Build a sort key with one type for all measures, keeping amounts exact. Higher is better."""
    return F.struct(
        F.lit(number).cast("double").alias("number"),
        F.lit(amount).cast(MONEY_TOTAL).alias("amount"),
    )


def _grade_thresholds(customers: DataFrame, sort_keys: dict[str, Column]) -> Column:
    """Return each measure's inclusive upper bounds for grades 1 to 4, as a scalar subquery."""
    counts = (
        customers.select(*(key.alias(name) for name, key in sort_keys.items()))
        .unpivot([], list(sort_keys), "measure", "merit")
        .groupBy("measure", "merit")
        .count()
    )
    ranked = with_running_aggregates(
        counts, ["measure"], ["merit"], customers=running_sum(F.col("count"))
    )

    def upper_bound(measure: str, grade: int) -> Column:
        within_grade = RFM_GRADES * F.col("customers_before") < grade * F.col(
            "customers_overall"
        )
        return F.max(
            F.when((F.col("measure") == measure) & within_grade, F.col("merit"))
        )

    thresholds = (
        F.array(*(upper_bound(name, grade) for grade in range(1, RFM_GRADES))).alias(
            name
        )
        for name in sort_keys
    )
    return ranked.agg(F.struct(*thresholds)).scalar()
