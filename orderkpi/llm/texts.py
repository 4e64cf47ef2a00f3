"""Text helpers shared by the corpus operators.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. ``bytes.split()`` and ``bytes.lower()`` follow
exactly that rule and change only A-Z, so tasks work on UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: A word, as a Java and Python regular expression.
WORD = r"[^\x20\x09-\x0D]+"


def byte_values(column: pa.Array) -> Iterator[bytes]:
    """The values of a binary column, null read as empty."""
    for value in column:
        yield value.as_py() or b""


def ascii_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text with A-Z lower-cased."""
    return text.lower().split()
