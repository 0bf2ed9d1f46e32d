"""Customer value analytics on Spark: audit, prepare, model, score, tier and monitor."""

__version__ = "0.1.0"
