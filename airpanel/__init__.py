"""airpanel: air-quality sensor time series on Spark.

Ingest monitoring feeds into one readings table, estimate and remove each
station's bias, profile coverage and seasonality, build lag, rolling and
sequence features, and train and score forecasting models. Every step is a
DataFrame-to-DataFrame function, so jobs compose with ``DataFrame.transform``
and run unchanged from a laptop to a large cluster.
"""

__version__ = "0.5.1"
