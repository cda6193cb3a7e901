"""pricelens: compare observed online product prices with official price indices on Spark.

The library turns archived XML price pages and JSON index pages into raw Parquet
tables, keeps daily price summaries and latest-wins monthly index marts up to date,
joins the two for comparison and watches the data for staleness, gaps, out-of-range
values, sudden price moves and schema drift.  Every operator is a lazy
``DataFrame -> DataFrame`` function; jobs in :mod:`pricelens.plans` compose them.
"""

__all__ = ["config", "session", "tables"]
