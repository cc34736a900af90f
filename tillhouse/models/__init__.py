"""Customer and price models, trained and scored on Spark."""
