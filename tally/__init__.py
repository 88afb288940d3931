"""tally: word counts, record exports, event-stream counters and counter tables on Spark.

Every public function takes and returns Spark DataFrames (or writes through
Spark's own sinks), so the work is planned by Catalyst and runs on the cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
