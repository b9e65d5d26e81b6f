"""Cutting long texts where no token can span the cut."""

from __future__ import annotations

import re
from collections.abc import Iterator

LONG_TEXT = 1 << 20
#: A single space between two characters that aren't white space: tokens begin with it, never go over it.
SAFE = re.compile(r"(?<=[^\s<|>]) (?=[^\s<|>])")


def word_starts(text: str, most: int = LONG_TEXT) -> Iterator[str]:
    """``text`` in parts of about ``most`` characters that each begin with the space before a word.

    A part goes on past ``most`` up to the next such space, if there is one.
    """
    start = 0
    while len(text) - start > most and (cut := SAFE.search(text, start + most)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]
