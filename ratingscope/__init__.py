"""ratingscope: Spark-native benchmarking of rated entities across groups and two periods.

The library validates raw fuel-economy rating tables, derives weighted harmonic and
consumption metrics, builds median and mean benchmarks with rankings, pairs each model
across two model years and measures the change with a distributed signed-rank test and
a repeatable bootstrap interval.  Every operator is a function from DataFrame to
DataFrame (or Column), so the work runs as Spark jobs whatever the table size.
"""

__version__ = "0.1.0"
