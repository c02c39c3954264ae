"""lanewatch: order-flow analytics on Spark.

Cleans raw order-line exports, scores shipping lanes, keeps typed warehouse
tables up to date with repeatable merges, and finds unusual orders with a
distributed Isolation Forest. Every step is a function from DataFrames to
DataFrames, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
