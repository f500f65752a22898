"""Customer churn scores, risk bands and explanations from loyalty-card sales, on Spark."""

__version__ = "0.1.0"
