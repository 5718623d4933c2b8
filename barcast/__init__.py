"""barcast: forecasting on five-minute market price bars with Spark.

The package turns quote feeds, API responses, bar-topic messages and CSV
history into typed open/high/low/close/volume bars, fits one regularised
linear model per symbol, scores bars in batch and on streams, pairs each bar
with the forecast made one interval earlier, fans documents out to the
symbol's locations and derives the dashboard series and error maps.

Layout:

* ``functions`` - column expressions (parsing, time keys, geohash, tiles).
* ``sources`` - readers and writers of the tables and landed files.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans`` - the jobs, each a function of ``(spark, tables_dir)``.
* ``streaming`` - the Structured Streaming forms of the jobs.
"""

__version__ = "0.1.0"
