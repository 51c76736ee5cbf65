"""souk: marketplace event reporting on Spark.

Purchase and usage events, the resource catalog, the user registry and the
category feed are read as DataFrames; every report is a composition of
built-in Spark operators (aggregations, joins, windows) so that Catalyst and
AQE plan the physical execution.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
