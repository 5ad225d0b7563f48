"""barflow: minute price bars on Spark.

A library of DataFrame transforms and Structured Streaming jobs for a delayed
one-minute price feed: it reshapes vendor quote frames into bars, gates and
lags scheduler ticks into the minutes to publish, encodes and decodes the JSON
messages on the feed topic, quarantines bad records, and loads an append and
a keyed copy of the fact table and its calendar dimension.  Company and
exchange dimensions, listing-page extraction and a set of analytics over the
warehouse complete it.

Every transform is a function from DataFrames to a DataFrame and works on
batch and streaming input alike; the jobs in ``barflow.plans`` wire them to
tables on disk.
"""

__version__ = "0.1.0"
