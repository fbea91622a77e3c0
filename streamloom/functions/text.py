"""Byte and text expressions, all JVM-side built-ins."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c) -> Column:
    """Decode bytes as UTF-8, replacing each maximal invalid sequence by U+FFFD.

    ``cast('string')`` keeps invalid bytes and ``decode`` raises on them;
    ``make_valid_utf8`` does the Unicode "maximal subpart" replacement, keeps
    a byte-order mark, CR and LF, and neither trims nor normalizes.  Null stays
    null and empty bytes give ''.
    """
    return F.make_valid_utf8(_col(c).cast("string"))


def is_utf8(c) -> Column:
    """True when the bytes are well-formed UTF-8 (no surrogates, no overlong forms)."""
    return F.is_valid_utf8(_col(c).cast("string"))


def upper_hex(c) -> Column:
    """Bytes as upper-case hexadecimal, two digits per byte; null stays null."""
    return F.hex(_col(c))


def head_hex(c, n_bytes: int = 16) -> Column:
    """The first ``n_bytes`` bytes in upper-case hex; '' for empty input."""
    return F.hex(F.substring(_col(c), 1, n_bytes))


def landed_file(c="spool_file") -> Column:
    """True for a finished landed file.

    Producers write a file under a name starting with '.' or '_' and rename it
    when it is complete, so such names mark files still being written.
    """
    name = _col(c)
    return ~(name.startswith(".") | name.startswith("_"))


def count_message(n, label="flume") -> Column:
    """'Received N <label> events.' -- the fixed report line, no singular form."""
    lab = F.lit(label) if isinstance(label, str) else label
    return F.concat(F.lit("Received "), _col(n).cast("string"), F.lit(" "), lab, F.lit(" events."))
