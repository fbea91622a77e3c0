"""Arrival-interval arithmetic on microsecond instants.

Intervals are ``[s*k, s*k + s)`` seconds since the Unix epoch, computed on the
integer microsecond count so the session time zone never matters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def interval_index(ts, seconds) -> Column:
    """k such that ts lies in [seconds*k, seconds*k + seconds); null for null ts."""
    width = (F.lit(seconds) if isinstance(seconds, int) else _col(seconds)).cast("long") * F.lit(1_000_000)
    micros = F.unix_micros(_col(ts))
    # floor division done exactly: the numerator is a multiple of the width
    return ((micros - F.pmod(micros, width)) / width).cast("long")


def interval_start(k, seconds) -> Column:
    """Start instant of interval k of the given width."""
    width = (F.lit(seconds) if isinstance(seconds, int) else _col(seconds)).cast("long") * F.lit(1_000_000)
    return F.timestamp_micros(_col(k) * width)
