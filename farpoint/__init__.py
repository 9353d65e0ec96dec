"""farpoint: clustering-based outlier detection on Spark DataFrames.

The library loads delimited sales and connection records, encodes and scales
their features, fits k-means with Spark MLlib, compares cluster counts by cost
and label entropy, and flags the rows that lie farthest from their cluster
centres. Every job takes and returns DataFrames; only model-sized data
(statistics, dictionaries, centroids and a threshold) reaches the driver.

Layout:

* ``farpoint.sources``    explicit table schemas and raw text feed parsers
* ``farpoint.functions``  column expressions shared by the jobs
* ``farpoint.operators``  scaling, encoding, k-means, assignment, scoring
* ``farpoint.plans``      the end-to-end jobs, each ``(spark, data_dir)``
* ``farpoint.streaming``  Structured Streaming ingest and scoring
"""

__version__ = "0.1.0"
