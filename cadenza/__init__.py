"""cadenza: music-catalog analytics and recommendation on Apache Spark.

The library is a set of composable ``DataFrame -> DataFrame`` functions:

* ``cadenza.sources``   -- reading raw exports and stored tables, writing results.
* ``cadenza.functions`` -- column expressions (integer validation, months, sets, distances).
* ``cadenza.operators`` -- cleaning, catalog joins, charts, playlists, pattern mining, similarity.
* ``cadenza.streaming`` -- the user-log filter as a Structured Streaming job.
* ``cadenza.plans``     -- ready-to-run queries and whole jobs over a folder of catalog tables.
"""

__version__ = "0.1.0"
