"""Token counts, encodings and packing, compared with the tokenizer libraries themselves."""

import base64
import gc
import os
import random
from array import array
from collections import Counter, defaultdict

import pytest
import tiktoken
from tokenizers import Tokenizer

from payline.llm.byte_bpe import TreeBpe, decode_ids, encode_text, round_trip
from payline.llm.packing import Piece, fill, pack_documents, powers_of_two
from payline.llm.token_counts import SPLIT_PATTERN, count_tokens

ODD = [None, "", " ", "a  b", " a ", "\n\n a \t b", "x<|endoftext|><|endoftext|> y", "it's they'll DON'T", "日本語 テスト", "½ x²", "🙂🙂", "a" * 3000, "ab" * 2000, " " * 500, "࢏ x࢏", "\x1c a\x85b"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    mixed = ["".join(rng.choice(" \n\taeioust.,'12é²日🙂") for _ in range(rng.randint(1, 80))) for _ in range(300)]
    return ODD + mixed + mixed[:5]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "kept", 7) for i, t in enumerate(texts)], "doc_id long, text string, ids string, n_tokens int").repartition(3)


def test_counts_match_the_library(docs, texts, folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    expected = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, path).collect()}
    assert got == dict(enumerate(expected))
    assert count_tokens(docs.limit(0), path).count() == 0


def spark_order(rows, docs):
    return docs.sparkSession.createDataFrame(rows, "doc_id long, text string, ids binary, n_tokens int, decoded binary")


def test_encoding_matches_the_library_and_decodes_to_the_text(docs, texts, folder):
    path = os.path.join(folder, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = decode_ids(encode_text(docs, path, SPLIT_PATTERN), path, SPLIT_PATTERN).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert list(memoryview(bytes(r.ids)).cast("I")) == library.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded).decode() == (texts[r.doc_id] or "")
    assert round_trip(docs, path, SPLIT_PATTERN).exceptAll(spark_order(rows, docs)).count() == 0


def test_a_word_is_encoded_once_whatever_punctuation_follows(folder):
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        codec = TreeBpe({base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}, SPLIT_PATTERN)
    encoded, tokens = Counter(), codec.tokens
    codec.tokens = lambda piece: encoded.update([piece]) or tokens(piece)
    list(codec.encode(["an overcomplicatedness, overcomplicatedness. overcomplicatedness;\nan"]))
    assert encoded[b" overcomplicatedness"] == 1
    kept = [x for memo in (codec.short, codec.pairs) for entry in memo.items() for x in entry]
    assert kept and not any(map(gc.is_tracked, kept))


def test_ids_in_the_surrogate_range_are_kept():
    ranks = {bytes([b]): 0xD7F0 + b for b in range(256)} | {b"ab": 0xDC00, b"abab": 0x10FFFF}
    codec = TreeBpe(ranks, SPLIT_PATTERN)
    (ids,) = codec.encode(["ababab 0 a"])
    assert array("I", ids).tolist() == [0x10FFFF, 0xDC00, *(0xD7F0 + b for b in b" 0 a")]
    assert codec.decode(array("I", ids).tolist()) == b"ababab 0 a"


def test_packing_keeps_every_token_once_without_padding(docs, texts, folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, path, end_id=1, length=64).collect():
        pieces[r.doc_id].append((r.start, list(memoryview(bytes(r.ids)).cast("I")), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = [x for _, part, _ in sorted(pieces[i]) for x in part]
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]
        assert {total for *_, total in pieces[i]} == {len(ids)}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0
    assert pack_documents(docs.limit(0), path, end_id=1).count() == 0


def test_pieces_go_to_the_cheapest_sequence_with_room():
    pieces = [Piece(i, 0, list(range(n)), n) for i, n in enumerate([5, 4, 3, 2, 2])]
    placed, left = fill(pieces, [8, 8], quadratic=0.1)
    assert [(k, len(p.ids)) for k, _, p in placed] == [(0, 5), (1, 4), (1, 3), (0, 2), (1, 1), (0, 1)]
    assert not left and powers_of_two(13) == [8, 4, 1]
