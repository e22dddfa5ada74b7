"""Hourly price series on Spark.

The package loads hourly price series (for example electricity market prices)
from API payloads, CSV landings and stored tables, keeps them in insert-only
or upsert stores, maintains daily statistics and computes the figures of a
price-risk report for many series at once. Everything is expressed as
DataFrame operations so that Catalyst plans the work and it scales with the
number of series and the length of their history.

Sub-packages:

* ``functions``  column expressions (timestamp parsing, labels, casts)
* ``sources``    table, payload and CSV readers, the API fetcher, writers
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end batch jobs over a folder of tables
* ``streaming``  Structured Streaming versions of the recurring loads
"""

__version__ = "0.1.0"
