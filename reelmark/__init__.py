"""Movie ratings on Spark, from raw data ingestion to rankings and recommendations."""

from reelmark.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]
