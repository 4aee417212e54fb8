"""Trending-topic analytics over a news knowledge-graph feed, built on Spark.

Batch jobs rank the names each article mentions per day, hour, segment or
publisher; streaming jobs keep rolling one-hour counts per name and a live
leaderboard. Every job is a composition of DataFrame and Structured Streaming
operators, so Catalyst plans it and the cluster runs it.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
