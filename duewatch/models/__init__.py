"""Models that help collectors act early, trained and applied with Spark ML."""
