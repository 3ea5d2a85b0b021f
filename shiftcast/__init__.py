"""Workload forecasting and capacity planning for a network of fulfilment sites, on Spark.

Every operator is a function from DataFrames to a DataFrame and handles all sites in one plan.
``shiftcast.plans`` wires the delivered tables to the operators and holds the runnable jobs.
"""

__all__ = ["functions", "sources", "operators", "models", "plans", "streaming"]
