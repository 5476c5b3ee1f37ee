"""Look up a value for every piece of many texts, computing each distinct piece once per worker.

Byte-level BPE cuts a text into pieces and encodes each on its own, so what a
piece yields (a count, its ids) can be kept. Texts are first cut at single
spaces, which is fast and always a piece boundary; texts with other white
space around a space go through the full pattern.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby

# Pieces kept per worker; beyond it the memo starts anew, which costs time and changes no result.
MEMO_PIECES = 300_000
# Characters looked up together, which bounds the memory for their pieces.
BLOCK_CHARS = 2_000_000

# White space other than the space and the line feed.
_OTHER_SPACE = re.compile("[\t\x0b-\r\x1c-\x1f\x85\xa0  -     　]")

# A quick test that spares most texts the search for unassigned code points.
_BEYOND_LATIN = re.compile("[^\x00-ɏ]")


def single_spaced(text: str) -> bool:
    """True if every space stands alone between other characters or at an end of the text."""
    return not ("  " in text or " \n" in text or "\n " in text or _OTHER_SPACE.search(text))


@lru_cache(maxsize=1)
def _unassigned() -> re.Pattern[str]:
    """Matches code points that Python's Unicode tables don't know yet."""
    ranges = []
    for free, run in groupby(range(sys.maxunicode + 1), lambda c: unicodedata.category(chr(c)) == "Cn"):
        if free:
            first = last = next(run)
            for last in run:
                pass
            ranges.append(f"\\U{first:08x}-\\U{last:08x}")
    return re.compile(f"[{''.join(ranges)}]")


def settled(text: str) -> bool:
    """True if libraries with older or newer Unicode tables agree on what is a letter in ``text``."""
    return text.isascii() or not (_BEYOND_LATIN.search(text) and _unassigned().search(text))


def one_word(text: str) -> bool:
    """True if ``text`` is a space and letters, which every such split pattern leaves whole."""
    return text[:1] == " " and text[1:].isalpha()


class PieceMemo:
    """Values by piece.

    ``split`` cuts a text into pieces by the full pattern. ``compute`` takes
    distinct strings, each one or several whole pieces, and returns a value
    for each; values of a text's strings come back in text order.
    """

    def __init__(self, split: Callable[[str], list[str]], compute: Callable[[list[str]], list], limit: int = MEMO_PIECES):
        self.split, self.compute, self.limit = split, compute, limit
        self.known: dict[str, object] = {}

    def _keys(self, text: str) -> list[str]:
        # A key without a space stands for a space and itself; one that ends in a space for itself without that.
        if single_spaced(text):
            keys = text.split(" ")
            keys[0] += " "
            return keys
        return [piece + " " for piece in self.split(text)]

    def values(self, texts: list[str]) -> Iterator[list]:
        """The list of values of each text, in order."""
        block: list[str] = []
        chars = 0
        for text in texts:
            block.append(text)
            chars += len(text)
            if chars >= BLOCK_CHARS:
                yield from self._block(block)
                block, chars = [], 0
        yield from self._block(block)

    def _block(self, texts: list[str]) -> Iterator[list]:
        if len(self.known) > self.limit:
            self.known.clear()
        known = self.known
        keys = [self._keys(text) for text in texts]
        found = [list(map(known.get, k)) for k in keys]
        missing = list({k for ks, vs in zip(keys, found, strict=True) if None in vs for k, v in zip(ks, vs, strict=True) if v is None})
        if missing:
            known.update(zip(missing, self.compute([k[:-1] if k[-1:] == " " else " " + k for k in missing]), strict=True))
        for ks, vs in zip(keys, found, strict=True):
            yield list(map(known.__getitem__, ks)) if None in vs else vs
