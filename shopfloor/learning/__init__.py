"""Machine learning models trained on historical plant data with Spark ML."""
