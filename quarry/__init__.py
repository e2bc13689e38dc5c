"""quarry: word-frequency analysis, text corpora, changelogs and event streams on Spark.

Every job is a function that takes DataFrames (or a SparkSession and a base
folder of Parquet tables) and returns a DataFrame; Catalyst plans the work.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
