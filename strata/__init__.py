"""strata: layered (bronze, silver, gold) road-crash and airport-passenger analytics on Spark.

Transforms are functions of DataFrames and Columns, so the same cleaning
expressions serve batch jobs and Structured Streaming queries. Only the
functions in ``strata.sources.tables``, ``strata.streaming`` and the build
jobs in ``strata.plans`` write anything.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
