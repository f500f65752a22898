"""Default business settings, which can be overridden through job arguments."""

# A customer has churned after more than this many whole days without a purchase.
CHURN_DAYS = 90
STANDARD_CHURN_DAYS = (90, 120, 180)

# Length of the recent-spend window, independent of the churn threshold.
RECENT_DAYS = 90

TEST_FRACTION = 0.3
SEED = 42

# A customer is predicted to churn above this probability.
DECISION_THRESHOLD = 0.5

# Lower probability bounds of the second, third and fourth risk bands.
RISK_CUTS = (0.2, 0.4, 0.6)
