"""logtide: keyed event-log analytics on PySpark.

Operators are plain ``DataFrame -> DataFrame`` functions built from Spark
built-ins, so the same code serves batch replays of a message log and, where
Spark allows, Structured Streaming.  Sub-packages:

* ``sources``   – log tables, streams, lookups, JSON decoding, incremental reads
* ``functions`` – Column expressions (card masking, number and date formats)
* ``operators`` – projections, routing, joins, aggregates, ordered scans
* ``plans``     – named queries over a folder of log tables
* ``streaming`` – streaming forms of the operators and their sinks
* ``jobs``      – runnable applications with input, output and checkpoint paths
"""

__all__ = ["session"]
