"""Short codes for vectors: every part of a vector becomes the index of the nearest entry of that part's codebook.

Codebooks are fitted by Lloyd's method on resident members. The parts of all
vectors are partitioned by the entry they belong to; who holds an entry's
members updates it from them, and after each update only parts whose nearest
entry changed move to another partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.llm.durable import durable
from payline.llm.integer_vectors import as_matrix, finite, first_rows, scaled

# Partitions that the members of one entry are spread over, so that no task holds a popular entry alone.
SALTS = 256
# Parts for which a further task is worth starting.
TASK_PARTS = 200_000
OWNER = ["position", "entry", "salt"]
MEMBER = "position int, entry int, salt int, part binary"
# Parts compared with a codebook at once.
BLOCK = 1 << 14


def nearest_entries(parts: np.ndarray, positions: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part in its position's codebook (ties: the first) and the squared distance."""
    best, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    for at in range(0, len(parts), BLOCK):
        some = slice(at, at + BLOCK)
        gap = books[positions[some]] - parts[some, None]
        distances = np.einsum("ijk,ijk->ij", gap, gap)
        best[some] = distances.argmin(axis=1)
        distance[some] = distances.min(axis=1)
    return best, distance


def _members(positions: np.ndarray, entries: np.ndarray, salts: np.ndarray, parts: np.ndarray, **more: np.ndarray) -> pa.RecordBatch:
    columns = {"position": positions, "entry": entries, "salt": salts}
    arrays = {name: pa.array(c.astype(np.int32)) for name, c in columns.items()} | {"part": pa.array([p.tobytes() for p in parts], pa.binary())}
    return pa.RecordBatch.from_pydict(arrays | {name: pa.array(c) for name, c in more.items()})


def _stored(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, ...]:
    parts = np.frombuffer(b"".join(batch.column("part").to_pylist()), "<i4").reshape(-1, width).astype(np.int64)
    return *(batch.column(c).to_numpy() for c in OWNER), parts


def settle(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Cut vectors (columns ``salt`` and ``vector``) into parts and send each to the owner of its nearest entry."""
    positions, _, width = books.shape

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = as_matrix(batch.column("vector"), positions * width).reshape(-1, width)
            place = np.tile(np.arange(positions), batch.num_rows)
            yield _members(place, nearest_entries(parts, place, books)[0], batch.column("salt").to_numpy().repeat(positions), parts.astype("<i4"))

    return durable(vectors.select("salt", "vector").mapInArrow(cut, MEMBER).repartition(*OWNER))


def updated_books(members: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks with every entry that has members replaced by their mean, rounded down.

    Owners add up what they hold; only those sums are shuffled, and one row
    an entry reaches the driver.
    """
    positions, entries, width = books.shape

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(positions * entries, np.int64), np.zeros((positions * entries, width), np.int64)
        for batch in batches:
            position, entry, _, parts = _stored(batch, width)
            np.add.at(totals, position * entries + entry, parts)
            counts += np.bincount(position * entries + entry, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(list(totals[used]), pa.list_(pa.int64()))], ["slot", "members", "totals"])

    sums = [F.sum(F.col("totals")[i].cast("decimal(20,0)")) for i in range(width)]
    out = books.copy()
    for r in members.mapInArrow(added, "slot long, members long, totals array<long>").groupBy("slot").agg(F.sum("members").alias("members"), F.array(*sums).alias("totals")).collect():
        out[divmod(r["slot"], entries)] = [int(t) // r["members"] for t in r["totals"]]
    return out


def migrate(members: DataFrame, books: np.ndarray) -> DataFrame:
    """Give every part its nearest entry in the new codebooks; only parts that change their entry are shuffled."""
    width = books.shape[2]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position, entry, salt, parts = _stored(batch, width)
            best, _ = nearest_entries(parts, position, books)
            yield _members(position, best, salt, parts.astype("<i4"), moved=best != entry)

    seen = durable(members.mapInArrow(compared, f"{MEMBER}, moved boolean"))
    return seen.where("not moved").drop("moved").union(seen.where("moved").drop("moved").repartition(*OWNER))


def usable(df: DataFrame, vector: str, scale: int) -> DataFrame:
    """``df`` with scaled integer vectors, without rows whose vector is null or holds null or non-finite components."""
    return df.where(finite(F.col(vector))).withColumn(vector, scaled(F.col(vector), scale))


def fit_codebooks(df: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 4096, positions: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks (position, entry, component; up to 256 entries) after ``rounds`` of Lloyd's method in exact integers.

    Components are multiplied by ``scale`` and rounded down. The first entries
    are the parts of the vectors with the ``entries`` smallest keys, so the
    result doesn't depend on how rows are ordered or divided. Rows with null
    vectors or null or non-finite components take no part; repeated rows
    count like others, null keys come last. Vectors of another length than
    the first one's are left out; one that can't be cut into ``positions`` equal
    parts fails. With fewer vectors than entries each is an entry; an empty
    table gives codebooks without entries.
    """
    rows = usable(df.select(key, vector), vector, scale)
    first = rows.orderBy(F.col(key).asc_nulls_last(), vector).limit(1).select(F.size(vector)).first()
    if first is None:
        return np.zeros((positions, 0, 0), np.int64)
    if first[0] % positions:
        raise ValueError(f"vectors of {first[0]} components can't be cut into {positions} equal parts")
    rows = rows.where(F.size(vector) == first[0])
    seeds = first_rows(rows, [F.col(key).asc_nulls_last()], vector, entries)
    books = seeds.reshape(len(seeds), positions, -1).transpose(1, 0, 2).copy()
    salt = F.pmod(F.xxhash64(key), F.lit(SALTS)).cast("int")
    members = settle(rows.select(salt.alias("salt"), F.col(vector).alias("vector")), books)
    tasks = max(members.count() // TASK_PARTS, df.sparkSession.sparkContext.defaultParallelism)
    members = members.coalesce(tasks)
    for left in reversed(range(rounds)):
        before, books = books, updated_books(members, books)
        if (before == books).all():
            break
        if left:
            members = migrate(members, books).coalesce(tasks)
    return books


def encode(df: DataFrame, books: np.ndarray, vector: str = "embedding", scale: int = 4096, out: str = "code", error: str = "error") -> DataFrame:
    """Add each vector's code (two hex digits a part) and the squared distance to what it stands for; no row moves.

    Rows that :func:`fit_codebooks` leaves out are dropped; columns named ``out`` or ``error`` are replaced.
    """
    positions, entries, width = books.shape
    rows = df.where(finite(F.col(vector)) & (F.size(vector) == (positions * width if entries else -1)))

    @F.arrow_udf("struct<code: string, error: long>")
    def coded(vectors: pa.Array) -> pa.Array:
        parts = as_matrix(vectors, positions * width).reshape(-1, width)
        best, distance = nearest_entries(parts, np.tile(np.arange(positions), len(vectors)), books)
        codes = [bytes(b).hex() for b in best.astype(np.uint8).reshape(-1, positions)]
        return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(distance.reshape(-1, positions).sum(axis=1))], ["code", "error"])

    return rows.withColumn("__coded", coded(scaled(F.col(vector), scale))).withColumns({out: F.col("__coded.code"), error: F.col("__coded.error")}).drop("__coded")
