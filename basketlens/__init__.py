"""basketlens: customer analytics for retail invoice data on Apache Spark.

The library turns raw invoice lines into cleaned lines, recency / frequency /
monetary (RFM) profiles and model features, reports churn risk per customer and
per country, and segments customers with k-means and Gaussian mixtures.  Every
operator is a function from DataFrames to DataFrames built from Spark SQL
expressions and ``pyspark.ml`` estimators, so Catalyst plans the work and it
scales out with the cluster.

Sub-packages:

* ``sources``   -- table readers, CSV text parsers and CSV sinks
* ``functions`` -- column expressions: risk rules, exact rounding, UTC time parts
* ``operators`` -- cleaning, quantiles, RFM, features, churn, reports, segmentation
* ``plans``     -- whole jobs and one query function per report, taking a data folder
* ``streaming`` -- Structured Streaming versions of the RFM and churn-rate tables
"""

__version__ = "0.1.0"
