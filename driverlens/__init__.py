"""driverlens: find which outside factors move a customer-satisfaction score, on Spark.

The package turns landed survey answers, statistics payloads, weather and news
into tables, enriches the answers with calendar and as-of joins, and ranks the
drivers of the score with rank correlation, an additive spline model and
permutation importance.  Every operator is a function from DataFrames to
DataFrames; the query-level jobs in :mod:`driverlens.plans` take a Spark
session and the folder holding the input tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
