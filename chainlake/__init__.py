"""chainlake: supply-chain event analytics on Apache Spark.

Landed supplier events (order created, order delayed, inventory low) are
cleaned into Silver, aggregated into Gold metric tables, merged into a small
star-schema warehouse (two dimensions, three daily facts) and served as
DataFrames for APIs and dashboards. The same transformations run in batch and
under Structured Streaming.
"""

__version__ = "0.1.0"
