"""Column names and table layouts shared by every job."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

ColumnTypes = Mapping[str, str]
"""Column names with their SQL types, in table order."""

CUSTOMER = "customer_id"
LABEL = "churned"
PROBABILITY = "churn_probability"

# Money is summed as decimals, so that totals do not depend on partitioning or row order.
MONEY = "decimal(18,4)"
MONEY_TOTAL = "decimal(28,4)"


class SaleField(NamedTuple):
    """A required header of a sales export, with the column and type it loads into."""

    header: str
    name: str
    type: str


SALE_FIELDS = (
    SaleField("FCH_FECHA", "sale_ts", "timestamp_ntz"),
    SaleField("COD_FARMACIA_SAP", "store_id", "string"),
    SaleField("REGION", "region", "string"),
    SaleField("COD_NRO_TARJETA", CUSTOMER, "string"),
    SaleField("EDAD", "age", "double"),
    SaleField("SEXO", "sex", "string"),
    SaleField("CNT_UNIDADES", "units", "double"),
    SaleField("MNT_VENTA_BRUTA", "gross_amount", MONEY),
    SaleField("MNT_VENTA_NETA", "net_amount", MONEY),
    SaleField("TICKETS", "tickets", "double"),
)
SALE_COLUMNS = tuple(field.name for field in SALE_FIELDS)

SALES: ColumnTypes = {"seq": "bigint"} | {
    field.name: field.type for field in SALE_FIELDS
}

PROFILE: ColumnTypes = {
    CUSTOMER: "string",
    "first_purchase_ts": "timestamp_ntz",
    "last_purchase_ts": "timestamp_ntz",
    "purchase_days": "bigint",
    "total_units": "double",
    "gross_mean": "double",
    "gross_total": "double",
    "net_mean": "double",
    "net_total": "double",
    "total_tickets": "double",
    "distinct_stores": "bigint",
    "top_region": "string",
    "age": "double",
    "sex": "string",
    "recency_days": "bigint",
    "tenure_days": "bigint",
    "monthly_frequency": "double",
    "avg_ticket": "double",
    "top_month": "int",
    "top_weekday": "int",
    "spend_change": "double",
    LABEL: "int",
}
LAST_SEEN_PROFILE: ColumnTypes = {
    name: PROFILE[name] for name in PROFILE if name != "purchase_days"
}

# The profile columns that a model learns from.
NUMERIC_FEATURES = (
    "age",
    "total_tickets",
    "monthly_frequency",
    "avg_ticket",
    "net_total",
    "net_mean",
    "recency_days",
    "tenure_days",
    "distinct_stores",
    "top_month",
    "top_weekday",
    "spend_change",
)
CATEGORICAL_FEATURES = ("sex", "top_region")
MODEL_COLUMNS = (CUSTOMER, *CATEGORICAL_FEATURES, *NUMERIC_FEATURES, LABEL)

# The profile columns that are published beside every score.
SIGNALS = ("recency_days", LABEL, "monthly_frequency", "avg_ticket")

TREE_NODES: ColumnTypes = {
    "model": "string",
    "tree_no": "int",
    "node_no": "int",
    "left_no": "int",
    "right_no": "int",
    "feature": "string",
    "threshold": "double",
    "leaf_value": "double",
    "cover": "double",
    "gain": "double",
}

# Nodes refer to features by name, so a table from another trainer may leave out feature_no.
MODEL_FEATURES: ColumnTypes = {
    "feature_no": "int",
    "feature": "string",
    "source_column": "string",
    "level_value": "string",
}


def to_ddl(layout: ColumnTypes) -> str:
    """The layout as a schema string for a reader."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in layout.items())


def conform_to_schema(rows: DataFrame, layout: ColumnTypes) -> DataFrame:
    """Select the layout's columns, in its order and with its types."""
    return rows.selectExpr(
        *(f"CAST({name} AS {sql_type}) AS {name}" for name, sql_type in layout.items())
    )
