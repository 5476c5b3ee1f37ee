"""Find and remove personal data: fixed patterns, and terms that the corpus shows to reveal them.

An entity (one address or number) is protected. A term that is mostly found
near one entity gives it away even where the entity itself is blanked: its
pointwise mutual information with the entity comes close to the entity's
whole information content. This holds for an entity that occurs once, too.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payline.llm.durable import durable

KINDS = ("email", "ip", "card", "phone", "term")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# The lookbehind starts a match only where a run of digits starts, which keeps long runs linear.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

# Words near an entity: up to so many on each side, within so many characters.
NEAR_WORDS = 5
NEAR_CHARS = 100
# Texts added to those that hold a term, for those that the corpus doesn't show. In a corpus
# of a few sentences, where every word is rare, this keeps ordinary words from being evidence.
UNSEEN = 0.5
# Shares of an entity's information content from which a term is generalised, and removed.
GENERALISE = 0.9
REMOVE = 0.97
# The bit map that tells which words of the corpus may be among given terms has so many bits a
# term, within 2 ** LEAST_BITS and 2 ** MOST_BITS; it is built in chunks of 2 ** CHUNK_BITS.
BITS_A_TERM = 256
LEAST_BITS = 26
MOST_BITS = 28
CHUNK_BITS = 16
# Different terms that a task counts before it passes its counts on.
COUNTED_TERMS = 200_000
# Common terms are found in one of so many parts of the corpus.
PARTS = 16

# Words are runs without apostrophes, ASCII punctuation, space or control characters; case doesn't matter.
_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum() and chr(c) != "_")
_TO_WORDS = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_WORD = re.compile(f"[^{re.escape(_SEPARATORS.decode())}’]+")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """True if the last digit checks the others."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """Addresses and numbers in a text as (kind, start, end) in code points, by start and kind.

    Each kind's matches are the leftmost ones without overlap; a match that
    fails its check (parts up to 255; 12 to 19 digits with a check digit; 9 to
    15 digits) is dropped whole.
    """
    spans = list(emails(text))
    if _DIGIT.search(text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12:
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and luhn(digits):
                    spans.append(("card", *m.span()))
        if "+" in text:
            spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def near_terms(text: str, spans: list[Span]) -> Iterator[tuple[str, str]]:
    """(entity, term) for the words next to each span that aren't part of a span."""
    for kind, start, end in spans:
        value = text[start:end].lower() if kind == "email" else "".join(filter(str.isdigit, text[start:end])) if kind != "ip" else text[start:end]
        low, high = max(0, start - NEAR_CHARS), min(len(text), end + NEAR_CHARS)
        before = [m.span() for m in _WORD.finditer(text, low, start) if m.start() > low or low == 0][-NEAR_WORDS:]
        after = [m.span() for m in _WORD.finditer(text, end, high) if m.end() < high or high == len(text)][:NEAR_WORDS]
        for a, b in before + after:
            if b - a > 1 and not text[a:b].isdigit() and all(b <= s or a >= e for _, s, e in spans if s < high and e > low):
                yield f"{kind}:{value}", text[a:b].lower()


class TermFilter:
    """A bit map over the hashes of terms: it knows all of them, and few other words.

    Executors build it in chunks, so the driver handles a few thousand rows at most.
    """

    def __init__(self, terms: DataFrame):
        self.bits = min(max((terms.count() * BITS_A_TERM).bit_length(), LEAST_BITS), MOST_BITS)
        bit = F.shiftrightunsigned(F.crc32(F.col("term").cast("binary")), 32 - self.bits)

        def chunk(rows: pa.Table) -> pa.Table:
            bits = rows.column("bit").to_numpy()
            map_ = np.zeros(1 << CHUNK_BITS, np.uint8)
            map_[bits & (1 << CHUNK_BITS) - 1] = 1
            return pa.table({"at": [int(bits[0]) >> CHUNK_BITS], "map": pa.array([np.packbits(map_, bitorder="little").tobytes()], pa.binary())})

        chunks = terms.select(bit.cast("long").alias("bit")).groupBy(F.shiftright("bit", CHUNK_BITS)).applyInArrow(chunk, "at long, map binary")
        wanted = np.zeros((1 << self.bits - CHUNK_BITS, 1 << CHUNK_BITS - 3), np.uint8)
        for row in chunks.collect():
            wanted[row["at"]] = np.frombuffer(row["map"], np.uint8)
        self.shared = terms.sparkSession.sparkContext.broadcast(wanted.ravel())

    def known(self, words: list[bytes]) -> list[bytes]:
        hashes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) >> np.uint32(32 - self.bits)
        bits = self.shared.value[hashes >> np.uint32(3)] >> (hashes & np.uint32(7)).astype(np.uint8) & np.uint8(1)
        return [words[i] for i in np.flatnonzero(bits)]


def distinct_words(text: str) -> list[bytes]:
    words = set(text.replace("’", " ").encode().translate(_TO_WORDS).lower().split())
    return list(words if text.isascii() else {w if w.isascii() else w.decode().lower().encode() for w in words})


def word_counts(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """In how many rows of the column ``text`` each of ``terms`` occurs: ``term`` and ``total``, computed once.

    One more row, with a null term, has the sum over all words. A filter
    spares most other words the way through the shuffle; the counts are exact.
    """
    wanted = TermFilter(terms)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        words_seen = 0
        for batch in batches:
            for text in batch.column("text").to_pylist():
                words = distinct_words(text)
                counts.update(wanted.known(words))
                words_seen += len(words)
            if len(counts) > COUNTED_TERMS:
                yield _count_rows(counts)
                counts = Counter()
        yield _count_rows(counts)
        yield pa.RecordBatch.from_arrays([pa.array([None], pa.string()), pa.array([words_seen])], ["term", "n"])

    return durable(texts.select("text").mapInArrow(counted, "term string, n long").groupBy("term").agg(F.sum("n").alias("total")))


def _count_rows(counts: Counter[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([w.decode() for w in counts], pa.string()), pa.array(counts.values(), pa.int64())], ["term", "n"])


def occurrences(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Where ``terms`` stand in the column ``text``, outside pattern spans: ``row``, ``term``, ``start`` and ``end``.

    A few other words that the filter takes for terms are among them.
    """
    wanted = TermFilter(terms)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[int, str, int, int]] = []
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist(), strict=True):
                known = set(wanted.known(distinct_words(text)))
                if known:
                    covered = [(start, end) for _, start, end in pattern_spans(text)]
                    for m in _WORD.finditer(text):
                        word = m[0].lower().encode()
                        if word in known and all(m.end() <= start or m.start() >= end for start, end in covered):
                            out.append((row, word.decode(), *m.span()))
            columns = zip(*out, strict=True) if out else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.string(), pa.int32(), pa.int32()), strict=True)], ["row", "term", "start", "end"])

    return texts.select("row", "text").mapInArrow(placed, "row long, term string, start int, end int")


def row_key(key: str, text: str) -> Column:
    """Tells rows apart by key and text; repeated rows share it, and so their spans."""
    return F.xxhash64(F.col(key), F.coalesce(F.col(text), F.lit("")))


def marked(df: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``row``, the pattern spans and the terms near them, one row per document."""

    @F.arrow_udf("struct<spans: array<struct<kind: string, start: int, end: int>>, near: array<struct<entity: string, term: string>>>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kinds = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        terms = pa.struct([("entity", pa.string()), ("term", pa.string())])
        for batch in batches:
            texts = batch.to_pylist()
            spans = [pattern_spans(t) for t in texts]
            near = [sorted(set(near_terms(t, s))) for t, s in zip(texts, spans, strict=True)]
            columns = [
                pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in row] for row in spans], pa.list_(kinds)),
                pa.array([[dict(zip(("entity", "term"), s, strict=True)) for s in row] for row in near], pa.list_(terms)),
            ]
            yield pa.StructArray.from_arrays(columns, ["spans", "near"])

    rows = df.select(F.col(key).alias(key), row_key(key, text).alias("row"), found(F.coalesce(F.col(text), F.lit(""))).alias("found"))
    return durable(rows.select(key, "row", "found.spans", "found.near"))


def telling_terms(marks: DataFrame, texts: DataFrame) -> DataFrame:
    """All spans, in any text, of terms that disclose an entity: ``row`` and ``terms``, for rows that have any.

    Each word counts once a text. With p(e) the share of these words that stand
    near entity e, and p(e|t) the share of the texts with term t that have it
    near e, the disclosed share of e's information content is
    log(p(e|t) / p(e)) / -log p(e): 1 for a term found nowhere else. So a term
    reaches a given share if the texts with it are at most p(e) ** (share - 1)
    times those that have it near e.
    """
    near = marks.select(F.explode("near").alias("n"))
    pairs = durable(near.groupBy("n.entity", "n.term").agg(F.count("*").alias("both")))
    sizes = pairs.groupBy("entity").agg(F.sum("both").alias("size"))
    most = [F.max(F.col("both") * F.pow("size", F.lit(share - 1))).alias(name) for name, share in (("generalise", GENERALISE), ("remove", REMOVE))]
    limits = durable(pairs.join(sizes, "entity").groupBy("term").agg(*most))
    texts_with = F.col("total") + UNSEEN

    # A term found in too many texts of one part of the corpus is in too many of all, so the whole corpus is
    # counted without the common terms. A word and the space after it take two bytes, which bounds their number.
    most_words = float(texts.agg(F.sum((F.octet_length("text") + 1) / 2)).first()[0] or 0)
    part = word_counts(texts.where(F.pmod("row", F.lit(PARTS)) == 0), limits.select("term"))
    common = part.join(limits, "term").where(texts_with > F.col("generalise") * most_words ** (1 - GENERALISE))
    limits = durable(limits.join(common.select("term"), "term", "left_anti"))

    totals = word_counts(texts, limits.select("term"))
    words = float(totals.where(F.col("term").isNull()).agg(F.sum("total")).first()[0] or 0)
    disclosed = limits.join(totals, "term").where(texts_with <= F.col("generalise") * words ** (1 - GENERALISE))
    disclosed = durable(disclosed.select("term", (texts_with <= F.col("remove") * words ** (1 - REMOVE)).alias("remove")))
    spans = occurrences(texts, disclosed).join(disclosed, "term")
    return spans.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "end", "remove"))).alias("terms"))


def texts_by_row(df: DataFrame, key: str, text: str) -> DataFrame:
    return df.select(row_key(key, text).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))


def find_personal_data(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All spans of every whole text: ``key``, ``spans`` (kind, start, end) and ``terms`` (start, end, remove).

    Positions are code points, ends exclusive. A null text counts as empty;
    null keys and repeated rows are rows like any other. Other columns are
    left out.
    """
    marks = marked(df, key, text)
    telling = telling_terms(marks, texts_by_row(df, key, text))
    return marks.join(telling, "row", "left").select(key, "spans", F.coalesce("terms", F.array().cast("array<struct<start:int,end:int,remove:boolean>>")).alias("terms"))


def blank(text: str, terms: list[dict]) -> str:
    """``text`` with its pattern spans and generalised terms named by kind, and removed terms gone."""
    marks = [(start, end, f"[{kind}]") for kind, start, end in pattern_spans(text)]
    marks += [(t["start"], t["end"], "" if t["remove"] else "[term]") for t in terms]
    out, at = [], 0
    for start, end, name in sorted(marks):
        if start >= at:
            out += [text[at:start], name]
        at = max(at, end)
    return "".join(out) + text[at:]


def sanitise(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace personal data in ``text``; all rows and the other columns stay as they are, null texts too."""
    telling = telling_terms(marked(df, key, text), texts_by_row(df, key, text))

    @F.arrow_udf("string")
    def blanked(texts: pa.Array, terms: pa.Array) -> pa.Array:
        return pa.array([t if t is None else blank(t, found or []) for t, found in zip(texts.to_pylist(), terms.to_pylist(), strict=True)], pa.string())

    telling = telling.select(F.col("row").alias("__row"), F.col("terms").alias("__terms"))
    joined = df.join(telling, row_key(key, text) == F.col("__row"), "left")
    return joined.withColumn(text, blanked(F.col(text), F.col("__terms"))).select(df.columns)
