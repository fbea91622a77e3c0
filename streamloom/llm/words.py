"""The words of a column of texts as one Arrow array, for operators that count or compare whole words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from streamloom.llm.flatbytes import flatten, word_spans

#: Word bytes by two conventions: all but ASCII white space; or letters, digits and everything beyond ASCII, without NUL.
NOT_SPACE = np.array([b not in b"\x20\x09\x0a\x0b\x0c\x0d" for b in range(256)])
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

_SAME = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_SAME >= 65) & (_SAME <= 90), _SAME + 32, _SAME).astype(np.uint8)


def words_of(texts: pa.Array | pa.ChunkedArray, is_word: np.ndarray, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """All words in order, as binary values, and the index of the text that each stands in.

    A word is a longest run of bytes of ``is_word``; with ``lower``, A-Z become a-z.
    Null and empty texts have no words.
    """
    data, bounds = flatten(texts)
    start, stop, text = word_spans(data, bounds, is_word)
    letters = (_LOWER if lower else _SAME)[data[is_word[data]]]  # words hold all word bytes, so these lie end to end
    ends = np.append(0, np.cumsum(stop - start))
    return pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(letters)]), text
