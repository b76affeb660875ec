"""dockwise: bike-share analytics on Spark DataFrames.

Trip records and station snapshots of a docked bike-share system are read
into typed DataFrames; the operators in :mod:`dockwise.operators` answer
ridership, station, route and journey questions with built-in Spark
expressions, and :mod:`dockwise.plans` wires them into jobs over a folder of
Parquet tables.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "ml"]
