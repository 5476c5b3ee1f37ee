"""Document fingerprints from prefix polynomial hashes.

The prefix array of a text answers, in constant time, what any of its spans
hashes to. Equal spans of any two texts, at any places, have equal hashes, so
a binary search finds the longest common extension from two places.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Two Mersenne-like primes under 2^31, so that products fit 64 bits, and a base for both.
PRIMES = (2_147_483_647, 2_147_483_629)
BASE = 1_000_003

# Characters of the spans that every fingerprint samples, and how many of their hashes it keeps.
SPANS = {1: 8, 2: 32, 4: 64, 16: 64}
# Digits of a fingerprint before its sketches: length and hash of the whole text.
HEAD = 24


def span_length(size: int) -> int:
    """The spans to compare a text of ``size`` by: short enough for many to fit into half of it."""
    return max(length for length in SPANS if length == 1 or (length == 2 and size > 4) or 8 * length <= size)


class Powers:
    """Powers of the base and of its inverse, grown as longer texts come."""

    def __init__(self, prime: int):
        self.prime = prime
        self.up = np.ones(1, np.uint64)
        self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        while self.up.size < n:
            size = self.up.size
            for name, base in (("up", BASE), ("down", pow(BASE, -1, self.prime))):
                known = getattr(self, name)
                setattr(self, name, np.concatenate([known, known * np.uint64(pow(base, size, self.prime)) % np.uint64(self.prime)]))


POWERS = tuple(map(Powers, PRIMES))


class PrefixHash:
    """Prefix hashes of one text, over its code points."""

    def __init__(self, text: str):
        self.codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.size = self.codes.size

    def _prefix(self, k: int) -> np.ndarray:
        powers = POWERS[k]
        powers.reach(self.size)
        terms = self.codes * powers.up[: self.size] % np.uint64(powers.prime)
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    @cached_property
    def prefixes(self) -> tuple[np.ndarray, np.ndarray]:
        """Sums of the terms before each place, under each prime (below 2^63 for any text in memory)."""
        return self._prefix(0), self._prefix(1)

    def span(self, start: int, length: int) -> tuple[int, ...]:
        """Hash of a span; equal for equal spans wherever they stand."""
        return tuple(int(h[start + length] - h[start]) % p.prime * int(p.down[start]) % p.prime if length else 0 for h, p in zip(self.prefixes, POWERS, strict=True))

    def common_extension(self, other: PrefixHash, here: int = 0, there: int = 0) -> int:
        """Length of the longest equal spans that start ``here`` and ``there``."""
        low, high = 0, min(self.size - here, other.size - there)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(here, middle) == other.span(there, middle):
                low = middle
            else:
                high = middle - 1
        return low

    def sketch(self, length: int) -> np.ndarray:
        """The least distinct hashes of all spans of ``length`` characters, as many as ``SPANS`` says."""
        if self.size < length:
            return np.zeros(0, np.uint32)
        keep = SPANS[length]
        prime = np.uint64(PRIMES[0])
        h = self.prefixes[0]
        spans = (h[length:] - h[:-length]) % prime * POWERS[0].down[: self.size - length + 1] % prime
        mixed = (spans * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)
        if mixed.size > 16 * keep:
            few = np.unique(mixed[mixed <= np.partition(mixed, 4 * keep)[4 * keep]])
            if few.size >= keep:
                return few[:keep]
        return np.unique(mixed)[:keep]

    @cached_property
    def fingerprint(self) -> str:
        """Length and hash of the whole text in hexadecimal digits, then a sketch for each of ``SPANS`` in base 64."""
        whole = f"{self.size:08x}{''.join(f'{h:08x}' for h in self.span(0, self.size))}"
        return ".".join([whole, *(base64.b64encode(self.sketch(length).astype("<u4").tobytes()).decode() for length in SPANS)])


def likeness(a: str, b: str) -> float:
    """Share of spans that two texts have in common (0 to 1), estimated from their fingerprints alone; 1 for equal texts.

    The shorter text sets the length of the spans for both.
    """
    if a[:HEAD] == b[:HEAD]:
        return 1.0
    size = min(int(a[:8], 16), int(b[:8], 16))
    length = span_length(size)
    place = list(SPANS).index(length) + 1
    one, two = (np.frombuffer(base64.b64decode(x.split(".")[place]), "<u4") for x in (a, b))
    least = np.union1d(one, two)[: SPANS[length]]
    shared = np.isin(least, np.intersect1d(one, two, assume_unique=True), assume_unique=True).sum()
    return float(2 * shared / (least.size + shared))


def in_order(df: DataFrame, key: str, text: str, partitions: int) -> DataFrame:
    """Deal documents to partitions by descending ``key``, each followed by the document that comes next.

    Returns ``key``, ``text``, ``part`` and ``guest``, sorted by part, guest
    and descending key. A partition's own rows are not guests; the guests
    after them start the next non-empty part (after the last: the first).
    Null keys come last; rows with equal keys are ordered by their text.
    """
    rows = df.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    value = F.coalesce(F.col("key").cast("double"), F.lit(float("-inf")))
    cuts = rows.agg(F.percentile_approx(value, [i / partitions for i in range(1, partitions)] or [0.5], 10 * partitions)).first()[0] or []
    splits = [float("-inf"), *sorted({c for c in cuts if c > float("-inf")}), float("inf")]
    if len(splits) < 3:
        splits.insert(1, 0.0)
    part = Bucketizer(splits=splits, inputCol="value", outputCol="bucket")
    dealt = part.transform(rows.withColumn("value", value)).withColumn("part", F.lit(len(splits) - 2) - F.col("bucket").cast("int"))
    heads = sorted(dealt.groupBy("part").agg(F.max("key").alias("key")).collect())
    # One row a part: where the rows with a part's first key are needed as guests.
    moves = [(heads[i].key, heads[i - 1].part) for i in range(len(heads))]
    guests = rows.join(F.broadcast(df.sparkSession.createDataFrame(moves, "head long, part int")), F.col("key").eqNullSafe(F.col("head")))
    both = dealt.select("key", "text", "part", F.lit(False).alias("guest")).union(guests.select("key", "text", "part", F.lit(True)))
    return both.repartitionById(partitions + 1, F.col("part")).sortWithinPartitions("part", "guest", F.desc_nulls_last("key"), F.xxhash64("text"), "text")


def edit(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def fingerprint_with_next(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every whole text, and compare it with an edited copy and with the next document.

    The next document is the one with the next lower ``key``, after the last
    the first; the edited copy has its last half replaced by the start of
    that. Returns ``key``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited``, ``near_next`` and
    ``same_start``, the number of characters that the text and its edited copy
    have in common from the start.

    A null text counts as empty. Null keys come last; a single document is
    its own next. Repeated rows are documents of their own; an empty table
    gives an empty table. Other columns are left out.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = ["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "same_start"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.int64()]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        out: list[tuple] = []

        def row(key: int | None, text: str, own: PrefixHash, following: str, other: PrefixHash) -> tuple:
            changed = edit(text, following)
            edited = PrefixHash(changed)
            digest = hashlib.sha256(changed.encode()).hexdigest()
            return key, own.size, digest, own.fingerprint, edited.fingerprint, likeness(own.fingerprint, edited.fingerprint), likeness(own.fingerprint, other.fingerprint), own.common_extension(edited)

        for batch in batches:
            for key, text, part, guest in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "part", "guest")), strict=True):
                own = PrefixHash(text)
                if held and held[0] == part:
                    out.append(row(held[1], held[2], held[3], text, own))
                held = None if guest else (part, key, text, own)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*out, strict=True), kinds, strict=True)], names)
                out = []

    schema = "key long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, same_start long"
    return in_order(df, key, text, partitions).mapInArrow(compared, schema).withColumnRenamed("key", key)
