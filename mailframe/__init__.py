"""mailframe: email analytics and retrieval as Spark DataFrame jobs.

The library turns mailbox exports and the raw message topic into bronze,
silver and gold tables, scores data quality, builds per-mailbox dashboards
and briefings, and answers whole tables of chat requests with filtered,
semantic and hybrid search over the mail index.

Every operator is a function from DataFrames to a DataFrame, so the jobs
compose with ``DataFrame.transform`` and run unchanged from a laptop to a
cluster.  Operators never collect data to the driver; clock-dependent ones
take an explicit ``as_of``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
