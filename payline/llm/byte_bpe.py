"""Byte-level BPE encoding as a tree reduction, and decoding.

Encodings form a monoid: the encoding of a joined string follows from those
of its halves. Only tokens near the joint can change, so a join re-encodes a
window around it and widens that until the window's outer tokens fit their
neighbours.
"""

from __future__ import annotations

import base64
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.llm.pieces import PieceMemo, one_word

# Encodings of short strings, of pairs of tokens and of pieces beside punctuation that a worker keeps of each kind.
MEMO_JOINS = 150_000
# Characters of pieces and their ids that a worker keeps, checked after each batch.
MEMO_CHARS = 12_000_000
# Bytes of the longest halves whose encoding is kept.
LONGEST_KEPT = 8
# Bytes from which a merge replaces all occurrences of a pair at once.
LONG_WINDOW = 64
# Tokens that a decoding leaf concatenates at once.
DECODE_LEAF = 4096

_NONE = sys.maxsize


class TreeBpe:
    """Encoder and decoder for one table of ranks (token bytes to id, lower merges first).

    Ids in work are strings with one character for each id. Such strings are
    quick to join, cut and look up, and the many that the memos hold cost the
    garbage collector nothing. UTF-32 turns them into 4 bytes an id.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.ranks = ranks
        self.bytes_of = {i: token for token, i in ranks.items()}
        self.pattern = regex.compile(pattern)
        self.short: dict[bytes, str] = {}
        self.pairs: dict[str, str] = {}
        self.pieces: dict[str, str] = {}
        self.memo = PieceMemo(self.pattern.findall, self._compute)
        self.kept = 0

    def merge(self, window: bytes) -> str:
        """Encode a short string directly: merge the lowest-ranked pair until none is left."""
        parts = [window[i : i + 1] for i in range(len(window))]
        if len(window) >= LONG_WINDOW:
            parts = self._merge_everywhere(parts)
        else:
            rank = self.ranks.get
            order = [rank(window[i : i + 2], _NONE) for i in range(len(window) - 1)]
            while order and (best := min(order)) != _NONE:
                i = order.index(best)
                parts[i] = token = self.bytes_of[best]
                del parts[i + 1], order[i]
                if i:
                    order[i - 1] = rank(parts[i - 1] + token, _NONE)
                if i < len(order):
                    order[i] = rank(token + parts[i + 1], _NONE)
        return "".join([chr(self.ranks[p]) for p in parts])

    def _merge_everywhere(self, parts: list[bytes]) -> list[bytes]:
        """Merge all occurrences of the lowest-ranked pair at once, which suits long repetitive strings."""
        ranks = self.ranks
        while len(parts) > 1:
            best = min((r for a, b in zip(parts, parts[1:]) if (r := ranks.get(a + b)) is not None), default=None)
            if best is None:
                break
            token, out, i = self.bytes_of[best], [], 0
            while i < len(parts):
                if i + 1 < len(parts) and parts[i] + parts[i + 1] == token:
                    out.append(token)
                    i += 2
                else:
                    out.append(parts[i])
                    i += 1
            parts = out
        return parts

    def pair(self, two: str) -> str:
        """The encoding of two tokens' joined bytes; they can stand side by side if it is the two themselves."""
        found = self.pairs.get(two)
        if found is None:
            if len(self.pairs) > MEMO_JOINS:
                self.pairs.clear()
            found = self.pairs[two] = self.merge(self._bytes(two))
        return found

    def join(self, left: str, right: str) -> str:
        """The encoding of the joined string.

        A sequence of tokens is the encoding of its bytes exactly if every
        two neighbours are the encoding of theirs. That holds inside both
        halves and inside the window, so two checks at its edges prove the
        tokens outside final; while one fails, the window doubles on that side.
        """
        if not left or not right:
            return left or right
        i = j = 1
        edge = left[-1] + right[0]
        middle = self.pair(edge)
        if middle == edge:
            return left + right
        while True:
            left_fits = i == len(left) or self.pair(edge := left[-i - 1] + middle[0]) == edge
            right_fits = j == len(right) or self.pair(edge := middle[-1] + right[j]) == edge
            if left_fits and right_fits:
                return left[: len(left) - i] + middle + right[j:]
            i = i if left_fits else min(2 * i, len(left))
            j = j if right_fits else min(2 * j, len(right))
            middle = self.merge(self._bytes(left[len(left) - i :] + right[:j]))

    def tokens(self, piece: bytes) -> str:
        """Encode one piece: halves first, then their join."""
        found = self.short.get(piece)
        if found is None:
            rank = self.ranks.get(piece)
            if rank is not None:
                return chr(rank)
            half = len(piece) // 2
            found = self.join(self.tokens(piece[:half]), self.tokens(piece[half:])) if half else ""
            if len(piece) <= LONGEST_KEPT:
                if len(self.short) > MEMO_JOINS:
                    self.short.clear()
                self.short[piece] = found
        return found

    def _compute(self, strings: list[str]) -> list[str]:
        if len(self.pieces) > MEMO_JOINS:
            self.pieces.clear()
        tokens, known, out = self.tokens, self.pieces, []
        for s in strings:
            if one_word(s):
                ids = known.get(s) or tokens(s.encode())
            else:
                pieces = self.pattern.findall(s)
                for piece in pieces:
                    if piece not in known:
                        known[piece] = tokens(piece.encode())
                ids = "".join([known[piece] for piece in pieces])
            out.append(ids)
        self.kept += sum(map(len, strings)) + sum(map(len, out))
        return out

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if self.kept > MEMO_CHARS:
            self.memo.known.clear()
            self.kept = 0
        for ids in self.memo.values(texts):
            yield "".join(ids).encode("utf-32-le", "surrogatepass")

    def _bytes(self, ids: str) -> bytes:
        return b"".join([self.bytes_of[ord(i)] for i in ids])

    def decode(self, ids: list[int]) -> bytes:
        """Bytes of the ids: those of each half, concatenated."""
        if len(ids) <= DECODE_LEAF:
            return b"".join(map(self.bytes_of.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@lru_cache(maxsize=4)
def _codec(path: str, pattern: str) -> TreeBpe:
    with open(path, "rb") as f:
        return TreeBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}, pattern)


def encode_text(df: DataFrame, ranks: str, pattern: str, text: str = "text", out: str = "ids") -> DataFrame:
    """Add the token ids of every whole ``text`` as the binary column ``out`` (little-endian, 4 bytes an id).

    ``ranks`` is the path, on every machine, of a file of base64 tokens and
    ranks (below 1,114,112); ``pattern`` cuts texts into pieces that are
    encoded separately.
    Strings of special tokens are ordinary text. A null text counts as empty
    and has no ids. A column already named ``out`` is replaced; repeated rows
    stay; no row moves between machines.
    """

    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(ranks, pattern)
        for batch in batches:
            yield pa.array(codec.encode(batch.to_pylist()), pa.binary())

    return df.withColumn(out, encoded(F.coalesce(F.col(text), F.lit(""))))


def decode_ids(df: DataFrame, ranks: str, pattern: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that the binary column ``ids`` (as :func:`encode_text` makes it) stands for; null ids give none.

    An id that the file doesn't hold fails the job.
    """

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(ranks, pattern)
        for batch in batches:
            yield pa.array([codec.decode(array("I", b).tolist()) for b in batch.to_pylist()], pa.binary())

    return df.withColumn(out, decoded(F.coalesce(F.col(ids), F.lit(b""))))


def round_trip(df: DataFrame, ranks: str, pattern: str, text: str = "text", ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Encode every whole ``text`` and decode its ids again, as :func:`encode_text` and :func:`decode_ids` do.

    Both happen in one pass, so a task holds one table of ranks.
    """

    @F.arrow_udf("struct<ids: binary, decoded: binary>")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(ranks, pattern)
        for batch in batches:
            encoded = list(codec.encode(batch.to_pylist()))
            decoded = [codec.decode(array("I", b).tolist()) for b in encoded]
            yield pa.StructArray.from_arrays([pa.array(encoded, pa.binary()), pa.array(decoded, pa.binary())], ["ids", "decoded"])

    made = df.withColumn("__coded", coded(F.coalesce(F.col(text), F.lit(""))))
    return made.withColumns({ids: F.col("__coded.ids"), out: F.col("__coded.decoded")}).drop("__coded")
