"""Column helpers shared by the operators that run as DataFrame functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value worked out once however often body uses it."""
    return F.transform(F.array(value), body)[0]


def without_first(array: Column, n: int = 1) -> Column:
    return F.slice(array, F.lit(n + 1), F.size(array))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case and all other characters as they are."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, letters, letters.lower())
    )
