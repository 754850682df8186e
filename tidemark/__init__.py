"""History-aware dimensional and fact modelling on Spark.

The package turns raw event and entity tables into compact models: cumulative
yearly snapshots, type-2 histories, deduplicated facts, activity date lists and
bitmaps, monthly metric arrays, and reports over broadcast and bucketed joins.

Layout:

* ``tidemark.sources``   declared schemas, readers, period tables, sinks and checks
* ``tidemark.functions`` column expressions (parsing, flags, bit packing, arrays)
* ``tidemark.operators`` reusable DataFrame operators (joins, dedup, sessions)
* ``tidemark.plans``     the modelling and reporting jobs
* ``tidemark.streaming`` Structured Streaming versions of the incremental jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
