"""martflow: a retail analytics pipeline on Spark.

Loads order, customer and product feeds, cleans and deduplicates them into
silver tables, keeps customer history, builds a star schema, answers metric
queries by dimension and time grain, checks data quality and exports results.
Every job is a DataFrame plan; nothing passes whole through the driver.
"""

from martflow.session import configure, scratch_root

__all__ = ["configure", "scratch_root"]
