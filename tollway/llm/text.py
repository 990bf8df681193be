"""Small helpers to walk through texts of any length."""

from __future__ import annotations

from collections.abc import Iterator

SLICE = 1 << 20

#: A word is a run of characters that are no ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def slices(text, size: int = SLICE) -> Iterator:
    """``text`` (string or bytes) in pieces of about ``size``, cut only before a blank or a line feed.

    Joined, the pieces are the text. A piece is longer than ``size`` where a
    single word is.
    """
    blank, line = (b" ", b"\n") if isinstance(text, bytes) else (" ", "\n")
    start, end = 0, len(text)
    while end - start > size:
        cut = max(text.rfind(blank, start + 1, start + size), text.rfind(line, start + 1, start + size))
        if cut < 0:
            found = [x for x in (text.find(blank, start + size), text.find(line, start + size)) if x >= 0]
            if not found:
                break
            cut = min(found)
        yield text[start:cut]
        start = cut
    yield text[start:]
