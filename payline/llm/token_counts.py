"""Token counts of a byte-level BPE vocabulary, by merging many pieces at once in numpy arrays."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.llm.pieces import PieceMemo, one_word, settled

# The published split pattern of byte-level BPE vocabularies of this family.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NONE = np.iinfo(np.int64).max


def byte_alphabet() -> list[str]:
    """The character that stands for each byte in such vocabularies: itself if it prints, else one from 256 on."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in prints else chr(next(spare)) for b in range(256)]


class RankMerger:
    """Merges of one vocabulary, applied to a batch of pieces held as one ragged array."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]]):
        self.size = max(vocab.values(), default=0) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        self.rank_of = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank_of]
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.byte_ids = np.array([vocab[c] for c in byte_alphabet()], np.int64)

    def _ranks(self, symbols: np.ndarray, rows: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the pair that starts at each position; ``_NONE`` where no merge applies."""
        out = np.full(at.size, _NONE)
        if not self.keys.size:
            return out
        inside = np.flatnonzero(at + 1 < symbols.size)
        inside = inside[rows[at[inside]] == rows[at[inside] + 1]]
        keys = symbols[at[inside]] * self.size + symbols[at[inside] + 1]
        slot = np.minimum(np.searchsorted(self.keys, keys), self.keys.size - 1)
        hit = self.keys[slot] == keys
        out[inside[hit]] = self.rank_of[slot[hit]]
        return out

    def counts(self, pieces: list[bytes]) -> np.ndarray:
        """Symbols left of each piece once no merge applies.

        Every round takes each piece's lowest-ranked pair and merges all its
        occurrences, from the left and without overlap. A pair with the new
        symbol always ranks higher than the merge that made it, so this is
        the same as merging one occurrence at a time.
        """
        counts = np.zeros(len(pieces), np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        rows = np.repeat(np.arange(len(pieces)), np.fromiter(map(len, pieces), np.int64, len(pieces)))
        ranks = self._ranks(symbols, rows, np.arange(symbols.size))
        while symbols.size:
            starts = np.flatnonzero(np.diff(rows, prepend=-1))
            sizes = np.diff(starts, append=symbols.size)
            lowest = np.minimum.reduceat(ranks, starts)
            done = lowest == _NONE
            if done.any():
                counts[rows[starts[done]]] = sizes[done]
                going = np.repeat(~done, sizes)
                symbols, rows, ranks = symbols[going], rows[going], ranks[going]
                lowest, sizes = lowest[~done], sizes[~done]
                if not symbols.size:
                    break
            hits = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            new_run = np.diff(hits, prepend=-2) != 1
            hits = hits[(hits - hits[new_run][np.cumsum(new_run) - 1]) % 2 == 0]
            symbols[hits] = self.merged[ranks[hits]]
            stays = np.ones(symbols.size, bool)
            stays[hits + 1] = False
            symbols, rows, ranks = symbols[stays], rows[stays], ranks[stays]
            merged_at = hits - np.arange(hits.size)
            touched = np.concatenate([merged_at, merged_at[merged_at > 0] - 1])
            ranks[touched] = self._ranks(symbols, rows, touched)
        return counts


class TokenCounter:
    """Counts the tokens of whole texts as the vocabulary file's own library does, without added tokens."""

    def __init__(self, path: str):
        from tokenizers import pre_tokenizers

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, cut = spec["model"], spec["pre_tokenizer"] or {}
        if model["type"] != "BPE" or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or spec["normalizer"]:
            raise ValueError(f"{path}: not a byte-level BPE vocabulary without prefix space and normalizer")
        self.merger = RankMerger(model["vocab"], [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]])
        added = sorted((re.escape(t["content"]) for t in spec["added_tokens"]), key=len, reverse=True)
        self.added = re.compile("|".join(added)) if added else None
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.cutter = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.piece_counts: dict[str, int] = {}
        self.memo = PieceMemo(self.split, self.compute)

    def split(self, text: str) -> list[str]:
        if settled(text):
            return self.pattern.findall(text)
        # The library's own tables decide which newer characters are letters.
        return [text[a:b] for _, (a, b) in self.cutter.pre_tokenize_str(text)]

    def compute(self, strings: list[str]) -> list[int]:
        pieces = [[s] if one_word(s) else self.split(s) for s in strings]
        if len(self.piece_counts) > self.memo.limit:
            self.piece_counts.clear()
        known = self.piece_counts
        new = list({p for ps in pieces for p in ps if p not in known})
        known.update(zip(new, self.merger.counts([p.encode() for p in new]).tolist(), strict=True))
        return [sum(map(known.__getitem__, ps)) for ps in pieces]

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special token's string inside a text counts as that one token."""
        parts, owners, out = [], [], [0] * len(texts)
        for i, text in enumerate(texts):
            cuts = self.added.split(text) if self.added and self.added.search(text) else [text]
            out[i] += len(cuts) - 1
            parts += cuts
            owners += [i] * len(cuts)
        for i, values in zip(owners, self.memo.values(parts), strict=True):
            out[i] += sum(values)
        return out


@lru_cache(maxsize=4)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(df: DataFrame, tokenizer: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """Add the token count of every whole ``text`` as the long column ``out``.

    ``tokenizer`` is the path, on every machine, of a byte-level BPE file of
    the tokenizers library. A null text counts as empty, which has 0 tokens. A
    column already named ``out`` is replaced; repeated rows stay; an empty
    table gives an empty table. No row moves between machines.
    """

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(tokenizer)
        for batch in batches:
            yield pa.array(counter.counts(batch.to_pylist()), pa.int64())

    return df.withColumn(out, counted(F.coalesce(F.col(text), F.lit(""))))
