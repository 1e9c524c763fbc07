"""lodgelake: Spark-native analytics for short-term rental listings and their reviews.

The package is a set of plain functions from DataFrames to DataFrames:

* ``functions``  – column expressions (money, percent and date parsing, labels, stamps)
* ``operators``  – cleaning, de-duplication, joins, marts, data quality, text, models, merges
* ``sources``    – file, catalog and JDBC readers and writers
* ``streaming``  – Structured Streaming jobs over the review file feed
* ``plans``      – whole jobs: bronze, silver, gold, export and the nightly refresh

The caller owns the SparkSession.  Paths, thresholds and credentials are arguments.
"""

__version__ = "0.1.0"
