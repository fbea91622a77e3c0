"""Splitting a text into the pieces that byte-level BPE encodes one by one."""

from __future__ import annotations

import regex

#: Contractions, words, numbers, punctuation and white space, as the public vocabularies were made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

split = regex.compile(PATTERN).findall

#: Blocks whose letters and numbers every Unicode version in use classifies alike, and white space.
_SETTLED = r"\x00-՗ء-ي٠-٩‐-⁰₠-₿ぁ-ゖァ-ヺ一-龥가-힣"
_unsettled = regex.compile(rf"[^{_SETTLED}\s]").search
_last_space = regex.compile(r"(?r)\s").search
_next_space = regex.compile(r"\s").search


def is_settled(text: str) -> bool:
    return text.isascii() or not _unsettled(text)


def pieces(text: str) -> list[str]:
    """The pieces of a text; joined, they give the text again.

    A word with a character outside the settled blocks, such as an emoji, is left whole, with the white space
    before it: the tokenizer library splits it by its own tables.  A piece never goes on from a word into white
    space, nor from more than one white space into a word, so the rest is split as it would be in the whole text.
    """
    if is_settled(text):
        return split(text)
    out, done = [], 0
    while found := _unsettled(text, done):
        space, end = _last_space(text, done, found.start()), _next_space(text, found.start())
        start, stop = space.start() if space else done, end.start() if end else len(text)
        out += split(text[done:start])
        out.append(text[start:stop])
        done = stop
    return out + split(text[done:])
