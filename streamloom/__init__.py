"""streamloom: ingest and monitor event streams with Spark DataFrames.

The library reads message-topic logs, landing folders of agent events and
growing log files, decodes their payloads, counts them per micro-batch or per
arrival interval, and writes results to restartable sinks.  Every transform is
a plain ``DataFrame -> DataFrame`` function, so the same code serves a stored
table (a replay) and a live ``readStream``.
"""

__all__ = ["schemas"]
