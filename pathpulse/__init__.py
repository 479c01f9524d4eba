"""pathpulse: web-traffic analytics on Spark.

Landed responses of a hosted hit-counting API are flattened into daily facts,
kept current by repeatable batch or streaming upserts, folded into a
latest-row-per-path snapshot, and turned into page-view and click-event
reports, quality checks and traffic summaries.  Everything is expressed with
DataFrames, Spark SQL and Structured Streaming.
"""

__all__ = ["schemas", "session"]
