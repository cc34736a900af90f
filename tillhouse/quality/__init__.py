"""Data quality: stored rules compiled to Spark aggregates, and schema validation."""
