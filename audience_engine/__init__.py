"""Audience expansion on Spark.

Profile and clean a customer table, select features by weight of evidence and
information value, train a boosted-tree model on a seed audience, then score,
rank and publish every candidate.  Every step is a DataFrame job: the only
values that reach the driver are per-column statistics and small metadata
tables (seed configs, fitted caps and fills, bin edges).
"""

__all__ = ["session", "settings"]
