"""Marketplace sales analytics on Spark DataFrames.

Every report is a function from DataFrames to a lazy DataFrame, built from
Spark's own relational operators so that Catalyst plans it and the same code
runs on a laptop or a cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
