"""Words of whole texts: runs of letters and digits.

Every character beyond ASCII counts as a letter, and only A-Z are put in lower
case, so the rule is the same in every language and library version.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
GAP = re.compile(rb"[^0-9a-z\x80-\xff]")


def word_lists(text: str | None, at_once: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists of about ``at_once`` bytes, so that
    a very long text does not become one very long list."""
    data = (text or "").encode().lower()
    at = 0
    while at < len(data):
        gap = GAP.search(data, at + at_once)
        end = gap.start() if gap else len(data)
        yield WORD.findall(data, at, end)
        at = end
