"""Near-duplicate documents by SimHash fingerprints and an index with a table for each half of them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payline.llm.components import connected_components
from payline.llm.durable import durable

BITS = 64
HALF = BITS // 2
# Fingerprints link at this many differing bits or fewer. Two of them then differ by at most one bit
# in their low halves, or their high halves are equal.
MAX_DISTANCE = 2
# Most fingerprints that a table entry compares with each of its visitors one by one.
CROWD = 32


def simhash(text: str, shingle_words: int) -> int:
    """The 64-bit fingerprint, as a signed integer: a bit is set if over half of the shingles' hashes have it.

    Words are split at ASCII white space, with A-Z in lower case. A text with
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    set_in = np.zeros(BITS, np.int64)
    for start in range(0, hashes.size, 1 << 16):
        part = hashes[start : start + (1 << 16)]
        set_in += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > hashes.size, bitorder="little").view(np.int64)[0])


def add_fingerprint(df: DataFrame, shingle_words: int, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Add the SimHash of every whole ``text`` as the long column ``out``, replacing one of that name; null counts as empty."""

    @F.arrow_udf("long")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([simhash(t, shingle_words) for t in batch.to_pylist()], pa.int64())

    return df.withColumn(out, hashed(F.coalesce(F.col(text), F.lit(""))))


def hex_digits(fingerprint: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def _bits(count: int) -> list[Column]:
    """Nothing and each single bit of ``count``: what turns a value into the members of its Hamming ball of radius 1."""
    return [F.lit(0).cast("long"), *(F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(count))]


def _crowd_links(crowd: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all of ``crowd`` that lie within ``MAX_DISTANCE``, in linear space.

    Both halves address an entry here: each fingerprint enters once for every
    member of the ball of radius 1 around it. Two within two bits share an
    entry, and an entry holds at most 65, all within two bits of each other,
    so linking them to the least one loses no connection. An entry keeps them
    as a bit mask, which Spark combines before the shuffle.
    """
    entries = crowd.select("fingerprint", F.explode(F.array(*_bits(BITS))).alias("flip")).select(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("entry"), "flip")
    matches = entries.groupBy("entry").agg(F.bit_or("flip").alias("flips"), F.max(F.col("flip") == 0).alias("own"))
    matches = matches.where(F.bit_count("flips") + F.col("own").cast("int") > 1)
    present = F.filter(F.array(*_bits(BITS)), lambda m: (m.bitwiseAND(F.col("flips")) != 0) | ((m == 0) & F.col("own")))
    members = F.transform(present, lambda m: F.col("entry").bitwiseXOR(m))
    return matches.select(members.alias("members")).select(F.explode("members").alias("a"), F.array_min("members").alias("b")).where("a != b")


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct fingerprints within ``MAX_DISTANCE`` bits of each other.

    Two tables index every fingerprint under its low and its high half. Each
    then visits the entries of the ball of radius 1 around its low half and
    the entry of its high half, and is compared in full with what it finds.
    Near copies can crowd an entry; those that live in or visit one with more
    than ``CROWD`` are linked by both halves at once, so their number never
    enters squared.
    """
    low = F.col("fingerprint").bitwiseAND(F.lit((1 << HALF) - 1))
    high = F.shiftrightunsigned("fingerprint", HALF) + F.lit(1 << HALF)
    residents = distinct.select(F.col("fingerprint").alias("a"), F.explode(F.array(low, high)).alias("entry"))
    visited = F.array(*(low.bitwiseXOR(bit) for bit in _bits(HALF)), high)
    visitors = distinct.select(F.col("fingerprint").alias("b"), F.explode(visited).alias("entry"))
    crowded = durable(residents.groupBy("entry").count().where(F.col("count") > CROWD).select("entry"))
    close = (F.col("b") < F.col("a")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE)
    found = residents.join(crowded, "entry", "left_anti").join(visitors, "entry").where(close).select("a", "b")
    crowd = visitors.join(crowded, "entry", "left_semi").select(F.col("b").alias("fingerprint")).distinct()
    return found.union(_crowd_links(crowd))


def link_fingerprints(df: DataFrame, fingerprint: str = "fingerprint") -> DataFrame:
    """Map each distinct fingerprint to the least one it reaches over links of at most ``MAX_DISTANCE`` bits.

    Returns (``fingerprint``, ``root``), one row per distinct fingerprint.
    """
    distinct = df.select(F.col(fingerprint).alias("fingerprint")).distinct()
    # Each row grows to many in the index, so the rows are spread over all partitions first.
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = durable(distinct.repartition(partitions, F.xxhash64("fingerprint")))
    roots = connected_components(fingerprint_links(distinct), "a", "b").withColumnRenamed("node", "fingerprint")
    return distinct.join(roots, "fingerprint", "left").select("fingerprint", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicates(df: DataFrame, shingle_words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document and give it its group of near duplicates.

    Returns ``key``, ``fingerprint`` (long) and ``component_id``, the least
    ``key`` of the group. Repeated rows stay. Documents without words share
    one fingerprint and so one group. A null key counts for no group's least
    key; a group of null keys has a null id. Other columns are left out.
    """
    marks = durable(add_fingerprint(df.select(F.col(key).alias(key), F.col(text).alias("text")), shingle_words).select(key, "fingerprint"))
    first = marks.groupBy("fingerprint").agg(F.min(key).alias("least"))
    rooted = durable(link_fingerprints(marks).join(first, "fingerprint"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id")
    return marks.join(named, "fingerprint").select(key, "fingerprint", "component_id")


def one_per_group(df: DataFrame, shingle_words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one row of each group of near duplicates, with all its columns: the one with the least ``key``.

    Null keys come last; rows that share the key are told apart by their text,
    and of rows that share both one stays.
    """
    content = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    marks = add_fingerprint(df.select(F.col(key).alias("id"), F.col(text).alias("text")), shingle_words)
    marks = durable(marks.select("id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("content"), "fingerprint"))
    first = marks.groupBy("fingerprint").agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", "content")).alias("least"))
    kept = link_fingerprints(marks).join(first, "fingerprint").groupBy("root").agg(F.min("least").alias("least"))
    # Both steps below use the same two columns, so whole texts are shuffled once at most.
    row = ["__id_of_row", "__content_of_row"]
    kept = kept.select(F.xxhash64("least.last", "least.id").alias(row[0]), F.col("least.content").alias(row[1]))
    marked = df.withColumn(row[0], F.xxhash64(F.col(key).isNull(), F.col(key))).withColumn(row[1], content)
    return marked.join(kept, row, "left_semi").dropDuplicates(row).drop(*row)
