"""tripline: ride-event lakehouse transformations on Spark.

Raw ride messages are landed as text (bronze), parsed, validated and
deduplicated into typed events (silver), and turned into ride facts and
aggregates (gold), with declarative data-quality checks and column
profiles.  Every step is a ``DataFrame -> DataFrame`` function so the same
code serves batch jobs and Structured Streaming queries.
"""

__all__ = ["schemas", "session"]
