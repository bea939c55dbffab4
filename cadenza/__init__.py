"""cadenza: track recommendations and listening analytics on Spark.

The package turns a track catalog, user ratings and logs of listen events,
recommendation lookups and HTTP requests into serving state (popularity
ranking, preference lists, current recommendations, bounded histories) and
into analytics over those logs.  Everything is expressed with DataFrames,
MLlib and Structured Streaming so that it runs unchanged from a laptop to a
large cluster.

Layout:

* ``functions``  column expressions (seeded hashing, listen-body parsing)
* ``sources``    table readers, catalog CSV reader, snapshot publishing,
                 key-value rendering
* ``operators``  DataFrame-in, DataFrame-out building blocks
* ``plans``      jobs that read named tables under a root folder and
                 compose operators; each takes ``(spark, root)``
* ``streaming``  Structured Streaming forms of the listen and request jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
