"""Column expressions: decoding, validation, time slicing and report text."""

from streamloom.functions.text import (
    decode_utf8,
    head_hex,
    is_utf8,
    landed_file,
    count_message,
    upper_hex,
)
from streamloom.functions.time import interval_index, interval_start

__all__ = [
    "decode_utf8",
    "head_hex",
    "is_utf8",
    "landed_file",
    "count_message",
    "upper_hex",
    "interval_index",
    "interval_start",
]
