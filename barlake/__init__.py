"""barlake: a Spark-native bronze/silver/gold lake for market price bars.

Quotes (open/high/low/close/volume bars) move from a provider's bar history
through a message topic into a raw bronze landing area, are decoded and
deduplicated into partitioned silver Parquet, and are summarised into gold
reports: one summary row per symbol and one daily row per symbol and date
with a seven-day moving average.

Every transformation is a function from DataFrame to DataFrame built from
Spark's own expressions, so the same code serves batch jobs and Structured
Streaming queries and stays inside whole-stage code generation.
"""

__version__ = "0.1.0"
