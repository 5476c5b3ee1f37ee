"""Pack tokenized documents into training sequences of equal length and near equal attention cost."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.llm.pieces import settled
from payline.llm.token_counts import byte_alphabet

# The split pattern of such vocabularies, with possessive repeats: the same pieces in less time.
FAST_SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

# Tokens packed together in a task's memory; each such block fills whole sequences and hands its rest on.
BLOCK_TOKENS = 1 << 20


class Piece(NamedTuple):
    """Ids of a document from ``start`` on; ``row`` tells the document, ``total`` its number of ids."""

    row: object
    start: int
    ids: np.ndarray
    total: int


class TextEncoder:
    """Ids of whole texts under a file of the tokenizers library.

    The compiled byte-pair encoder of tiktoken is several times faster; it
    gives the same ids if merges rank in id order. Texts with characters too
    new for either library's letter tables go to the tokenizers library.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.slow = Tokenizer.from_file(path)
        self.fast = None
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, cut = spec["model"], spec["pre_tokenizer"] or {}
        merged = [model["vocab"].get("".join(m.split(" ") if isinstance(m, str) else m), -1) for m in model.get("merges", [])]
        if model["type"] == "BPE" and cut.get("type") == "ByteLevel" and not cut.get("add_prefix_space") and not spec["normalizer"] and merged == sorted(merged):
            byte_of = {c: b for b, c in enumerate(byte_alphabet())}
            ranks = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items()}
            self.fast = tiktoken.Encoding("file", pat_str=FAST_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={t["content"]: t["id"] for t in spec["added_tokens"]})

    def encode(self, text: str) -> np.ndarray:
        if self.fast and settled(text):
            return self.fast.encode_to_numpy(text, allowed_special="all")
        return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=4)
def _encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


def add_length(df: DataFrame, tokenizer: str, text: str = "text", out: str = "tokens") -> DataFrame:
    """Add the number of ids of every whole ``text`` as the long column ``out``, replacing one of that name; null counts as empty."""

    @F.arrow_udf("long")
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            yield pa.array([len(encoder.encode(t)) for t in batch.to_pylist()], pa.int64())

    return df.withColumn(out, measured(F.coalesce(F.col(text), F.lit(""))))


def fill(pieces: list[Piece], capacities: list[int], quadratic: float) -> tuple[list[tuple[int, int, Piece]], list[Piece]]:
    """Assign pieces to sequences; returns (sequence, offset, piece) and what is left.

    A piece of n tokens costs ``n + quadratic * n * n``. Pieces go, longest
    first, to the cheapest sequence that can take them whole. Those that fit
    nowhere are cut along the room left, again cheapest sequence first.
    """
    room = np.array(capacities, np.int64)
    used = np.zeros(room.size, np.int64)
    cost = np.zeros(room.size)
    placed: list[tuple[int, int, Piece]] = []

    def put(k: int, piece: Piece) -> None:
        n = len(piece.ids)
        placed.append((k, int(used[k]), piece))
        used[k] += n
        room[k] -= n
        cost[k] += n + quadratic * n * n

    rest = []
    for piece in sorted(pieces, key=lambda p: -len(p.ids)):
        k = int(np.argmin(np.where(room >= len(piece.ids), cost, np.inf))) if room.size else 0
        if room.size and room[k] >= len(piece.ids):
            put(k, piece)
        else:
            rest.append(piece)
    left = []
    for piece in rest:
        while len(piece.ids) and room.any():
            k = int(np.argmin(np.where(room > 0, cost, np.inf)))
            n = min(int(room[k]), len(piece.ids))
            put(k, piece._replace(ids=piece.ids[:n]))
            piece = piece._replace(start=piece.start + n, ids=piece.ids[n:])
        if len(piece.ids):
            left.append(piece)
    return placed, left


def powers_of_two(n: int) -> list[int]:
    """The powers of two that add up to ``n``, largest first."""
    return [1 << b for b in range(n.bit_length() - 1, -1, -1) if n >> b & 1]


def pack_documents(df: DataFrame, tokenizer: str, end_id: int, length: int = 2048, quadratic: float = 1 / 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize whole texts and pack them into sequences of ``length`` tokens (a power of two).

    Returns one row per piece of a document: ``key``, ``start`` (ids of the
    document before it), ``length``, ``doc_tokens`` (with the closing
    ``end_id``), ``sequence_id``, ``offset`` in the sequence and ``ids``
    (little-endian, 4 bytes an id). Documents longer than a sequence fill
    whole ones; the rest is balanced by attention cost, in blocks of bounded
    size, within each input partition, so nothing is shuffled. A partition's
    last tokens go into shorter sequences whose lengths are powers of two, so
    no sequence needs padding. Sequence ids are unique, with gaps.

    A null text counts as empty and gives the closing id alone; null keys and
    repeated rows are documents of their own. Other columns are left out.
    """
    if length & (length - 1) or length < 1:
        raise ValueError("length must be a power of two")
    field = df.schema[key]
    fields = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    source = df.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        sequence = TaskContext.get().partitionId() << 33
        kind = None

        def rows(placed: list[tuple[int, int, Piece]], sequences: int) -> pa.RecordBatch:
            nonlocal sequence
            columns = [
                pa.array([p.row for _, _, p in placed], kind),
                pa.array([p.start for _, _, p in placed], pa.int64()),
                pa.array([len(p.ids) for _, _, p in placed], pa.int64()),
                pa.array([p.total for _, _, p in placed], pa.int64()),
                pa.array([sequence + k for k, _, _ in placed], pa.int64()),
                pa.array([offset for _, offset, _ in placed], pa.int64()),
                pa.array([p.ids.astype("<u4").tobytes() for _, _, p in placed], pa.binary()),
            ]
            sequence += sequences
            return pa.RecordBatch.from_arrays(columns, ["key", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        whole: list[tuple[int, int, Piece]] = []
        waiting: list[Piece] = []
        tokens = held = 0
        for batch in batches:
            kind = batch.schema.field("key").type
            for row, body in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = np.append(encoder.encode(body), np.uint32(end_id)).astype(np.uint32)
                cut = len(ids) // length * length
                for start in range(0, cut, length):
                    whole.append((len(whole), 0, Piece(row, start, ids[start : start + length], len(ids))))
                if cut < len(ids):
                    waiting.append(Piece(row, cut, ids[cut:], len(ids)))
                    tokens += len(ids) - cut
                held += len(ids)
                if held >= BLOCK_TOKENS:
                    if whole:
                        yield rows(whole, len(whole))
                    capacities = [length] * (tokens // length)
                    placed, waiting = fill(waiting, capacities, quadratic)
                    if placed:
                        yield rows(placed, len(capacities))
                    whole, tokens = [], sum(len(p.ids) for p in waiting)
                    held = tokens
        if whole:
            yield rows(whole, len(whole))
        if waiting:
            capacities = [length] * (tokens // length) + powers_of_two(tokens % length)
            yield rows(fill(waiting, capacities, quadratic)[0], len(capacities))

    out = source.mapInArrow(packed, f"key {field.dataType.simpleString()}, {fields}")
    return out.withColumnRenamed("key", key)
