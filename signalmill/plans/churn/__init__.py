"""Customer churn: features, labels, models, revenue at risk and retention recommendations."""
