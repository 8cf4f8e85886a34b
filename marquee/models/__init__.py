"""Model training, tuning and evaluation with Spark ML."""
