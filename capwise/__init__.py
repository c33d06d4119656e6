"""capwise: rank signings by production per dollar, on Spark.

The library is a set of DataFrame operators for roll-up, record linkage,
value scoring, keyed upsert and quality checks, plus the jobs that compose
them.  Every operator takes and returns lazy DataFrames, so Catalyst sees
whole plans and pushes filters and column pruning down to the scans.

Sub-packages:

* ``sources``   readers for the stored tables, the daily transaction feed
                and the hand-kept financials.
* ``functions`` column expressions: name keys, similarity, conformance,
                value metric and tier.
* ``operators`` reusable DataFrame operators: roll-ups, dedup windows,
                the similarity join, graph iterations, versioned upserts.
* ``plans``     the jobs and reports, one function per query, each taking
                ``(spark, root)`` where ``root`` holds the input tables.
* ``streaming`` Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
