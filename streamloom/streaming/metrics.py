"""Counts of a stream's batches, taken while the rows pass by on their way to another sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

METRIC = "events_of_batch"


def counted(events: DataFrame) -> DataFrame:
    """The same events; their number in each batch goes to the session's ``BatchCounts``."""
    return events.observe(METRIC, F.count(F.lit(1)).alias("n"))


class BatchCounts(StreamingQueryListener):
    """Calls ``report(query name, batch number, events)`` for every batch of ``counted`` events.

    Register it with ``spark.streams.addListener``.  Nothing is read again for the count.
    """

    def __init__(self, report: Callable[[str, int, int], None]):
        self.report = report

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        found = event.progress.observedMetrics.get(METRIC)
        if found is not None:
            self.report(event.progress.name, event.progress.batchId, found.n)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass
