"""Landing folders: finished files, landing order and per-file batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamloom.functions.text import landed_file


def require_endpoints(endpoints) -> dict[str, str | None]:
    """Normalise an endpoint mapping (name -> location) and reject an empty one.

    A list of names is accepted too (locations unknown).  The check runs
    before any query is built, so nothing starts with a bad configuration.
    """
    if endpoints is None:
        raise ValueError("an endpoint mapping is required")
    mapping = dict(endpoints) if isinstance(endpoints, dict) else {e: None for e in endpoints}
    if not mapping:
        raise ValueError("the endpoint mapping is empty")
    return mapping


def landed_events(events: DataFrame) -> DataFrame:
    """Events carried by finished files (names not starting with '.' or '_')."""
    return events.where(landed_file("spool_file"))


def endpoint_events(events: DataFrame, endpoints) -> DataFrame:
    """Landed events of the listed endpoints."""
    names = list(require_endpoints(endpoints))
    cond = F.col("endpoint") == F.lit(names[0]) if len(names) == 1 else F.col("endpoint").isin(names)
    return landed_events(events).where(cond)


def landing_order(spool_files: DataFrame, endpoint: str | None = None) -> DataFrame:
    """Finished files ranked from 0 per endpoint by (modified_at, file_name).

    The ranking runs on the file manifest -- one row per file, not per event --
    so a window per endpoint stays small even for a busy endpoint.
    """
    files = spool_files.where(landed_file("file_name"))
    if endpoint is not None:
        files = files.where(F.col("endpoint") == F.lit(endpoint))
    w = Window.partitionBy("endpoint").orderBy("modified_at", "file_name")
    return files.withColumn("rank", (F.row_number().over(w) - 1).cast("long"))


def file_batches(spool_files: DataFrame, files_per_batch: int, endpoint: str | None = None) -> DataFrame:
    """The micro-batch that reads each landed file under a files-per-batch cap."""
    if files_per_batch < 1:
        raise ValueError("files_per_batch must be at least 1")
    ranked = landing_order(spool_files, endpoint)
    return ranked.withColumn("batch_id", (F.floor(F.col("rank") / F.lit(files_per_batch))).cast("long"))


def header_identity(headers="headers"):
    """A groupable, order-independent form of a header map.

    Map columns cannot be grouped or compared; the entries sorted by key (keys
    are unique in a map) identify the same key-value pairs.
    """
    h = F.col(headers) if isinstance(headers, str) else headers
    return F.array_sort(F.map_entries(h))
