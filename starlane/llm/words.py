"""Words of UTF-8 texts as bytes: runs of digits, letters and characters beyond ASCII, A-Z in lower case."""

from __future__ import annotations

import re

# Every byte of a character beyond ASCII lies above 0x7F, so the pattern never cuts such a character.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: bytes | None) -> list[bytes]:
    """The words in order; a null text has none. ``bytes.lower`` changes the letters A-Z only."""
    return WORD.findall(text.lower()) if text else []
