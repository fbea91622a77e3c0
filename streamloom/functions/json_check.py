"""Strict JSON-object check (RFC 8259), as an Arrow-batched pandas UDF.

Spark's JSON reader is lenient (it accepts NaN, trailing content in some
modes, comments with options), so strict validation uses Python's parser with
non-standard constants rejected.  It runs only on the rows that need it.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType


def _reject_constant(name):
    raise ValueError(f"non-standard JSON constant {name}")


class Whole(str):
    """The text of a number without fraction or exponent; its length is no reason to reject it."""


class Fraction(str):
    """The text of any other number."""


_DECODER = json.JSONDecoder(parse_constant=_reject_constant, parse_int=Whole, parse_float=Fraction)
_PART = re.compile(r'"(?:[^"\\]|\\.)*"|[\[\]{}]|[^"\[\]{}]+|"', re.S)


def _decode_deep(text: str) -> object:
    """JSON of any depth, its nested parts as null: each object or array is decoded once its own members are."""
    levels, outer = [[]], None
    for part in _PART.findall(text):
        if part in "[{":
            levels.append([part])
        elif part in "]}":
            inner = levels.pop()
            outer = _DECODER.decode("".join([*inner, part]))
            if not levels:
                raise ValueError("a bracket closes that was never opened")
            levels[-1].append("null")
        else:
            levels[-1].append(part)
    if len(levels) > 1 or "".join(levels[0]).strip(" \t\n\r") != "null":
        raise ValueError("not one object or array")
    return outer


def json_object(b) -> dict | None:
    """The top-level members of bytes that are UTF-8 text holding exactly one JSON object,
    optionally surrounded by JSON white space (space, tab, LF, CR); None for anything else."""
    if b is None:
        return None
    try:
        text = bytes(b).decode("utf-8")
        try:
            value = _DECODER.decode(text)
        except RecursionError:
            value = _decode_deep(text)
    except (UnicodeDecodeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def is_json_object_bytes(b) -> bool:
    return json_object(b) is not None


@pandas_udf(BooleanType())
def is_json_object(values: pd.Series) -> pd.Series:
    return values.map(is_json_object_bytes).astype(bool)
