"""Models trained on the churn feature table."""
