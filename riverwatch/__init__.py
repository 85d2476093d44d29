"""River-gauge status analytics on Apache Spark.

Turns large tables of river-gauge observations into status reports: the latest
level or discharge of every gauged river reach, its trend against the preceding
day, its place among historical exceedance percentiles and alert levels, and
map features for publishing. Every job is a composition of DataFrame operators
so that Catalyst and adaptive query execution plan it for the cluster.
"""

__all__ = ["jobs"]
