"""Long texts in parts, so that a task's memory doesn't grow with the longest text."""

from __future__ import annotations

import re
from collections.abc import Iterator

BEFORE_WORD = re.compile(r"(?<=\S) (?=\S)")
BETWEEN_WORDS = re.compile(r" (?<=\S )(?=\S)")  # finds the same, and is faster where many are looked for


def text_parts(text: str, size: int = 1 << 18) -> Iterator[str]:
    """Parts of about `size` characters that make up the text.  All but the first begin with a single space before a
    word, where tokenizers never join what stands on both sides.  A text without such spaces stays whole."""
    first = 0
    while len(text) - first > size and (cut := BEFORE_WORD.search(text, first + size)):
        yield text[first : cut.start()]
        first = cut.start()
    yield text[first:]


def byte_characters() -> dict[str, int]:
    """How the vocabularies of byte-level tokenizers write each byte: printable ones as themselves, all others as the code
    points from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
