"""peerflow: analytics for peer-reviewed learning programmes on Apache Spark.

The library loads, validates and exports the tables of a school where
students review each other's project attempts, applies the review
workflow's write rules to batches or streams of commands, and computes
reports over the result.  Everything is expressed with DataFrames and
Spark SQL so that Catalyst plans the work and it scales with the cluster.
"""

from peerflow.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
