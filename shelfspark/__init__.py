"""Book-list analytics on Spark: ingest, enrich, sample, profile, train and score."""

__version__ = "0.1.0"
