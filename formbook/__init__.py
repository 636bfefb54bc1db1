"""formbook: race-analytics jobs for ranked horse races, written as Spark DataFrame pipelines.

The library reads raw vendor race feeds and hourly weather, stages and reconciles them, builds
point-in-time features for runners, riders and trainers, rates horses, trains Spark ML models and
reports accuracy and betting returns.  Every public job is a function from DataFrames (or a
SparkSession plus an input folder) to a DataFrame, so jobs compose and Catalyst plans them.
"""

__all__ = ["session", "functions", "operators", "sources", "plans", "streaming"]
