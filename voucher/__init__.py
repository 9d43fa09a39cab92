"""voucher: load, clean and search natural-history specimen catalogues on Spark.

The library turns raw catalogue export lines (text cells, JSON lists inside
cells) into a typed specimen catalogue, upserted by record id, and answers the
catalogue's searches, facets, audits and result tables as DataFrame jobs.

Sub-packages:

* ``functions`` -- Column builders (white space, JSON kinds, numbers, dates,
  wildcards, words) used everywhere else.
* ``sources``   -- readers and writers: export tables, CSV exports, versioned
  catalogue snapshots, quarantine and JSON document sinks.
* ``operators`` -- DataFrame-in/DataFrame-out steps: cleaning, rejects,
  upsert, search, facets, result shaping, audits, links, sketches.
* ``plans``     -- whole jobs over a folder of tables, one per report or search.
* ``streaming`` -- Structured Streaming versions of the load and the counters.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
