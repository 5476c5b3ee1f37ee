"""Every column that the queries on a store return, computed directly from its rows, which are all made up for these tests."""

import base64
import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from payline.llm import queries
from payline.llm.main_text import main_text
from payline.llm.prefix_hashes import PrefixHash, edit, likeness
from payline.llm.simhash import simhash
from payline.llm.token_counts import SPLIT_PATTERN
from tests.llm.test_groups import least_reachable
from tests.llm.test_text_filters import PAGE, plain_spans

PLAIN = ["river", "stone", "garden", "winter", "letter", "music", "bread", "window", "harbour", "lantern", "été", "straße"]


def toxic(i):
    return i % 4 == 0


def good(i):
    return i % 5 > 0


def text_of(rng, i):
    words = rng.choices(PLAIN, k=40)
    if toxic(i):
        words[rng.randrange(40)] = rng.choice(["blasted", "blastes", "blaster"])
    if i % 9 == 0:
        words[5:5] = [f"x{i}@mail.example", "10.0.0.7", "4111 1111 1111 1111", "+1 (942) 555-3625"]
    return " ".join(words) if good(i) else " | ".join(words) + " |||"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    texts = {i: text_of(rng, i) for i in range(900)}
    texts |= {1000 + i: texts[2] for i in range(12)} | {1100 + i: f"{texts[i]} {rng.choice(PLAIN)}" for i in range(20)}
    return texts | {2000: None, 2001: "", 2002: " \n ", 2003: "bread and music " * 4000, 2004: "🙂", 2005: None}


def write(spark, base, texts, shown=lambda i, label: label):
    """A store with the tables of these tests; ``shown`` gives the label that stands there."""
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(5).write.parquet(f"{base}/documents.parquet")
    labels = [(i, shown(i, int(good(i))), shown(i, int(toxic(i)))) for i in range(900)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").coalesce(2).write.parquet(f"{base}/labels.parquet")


@pytest.fixture(scope="module")
def store(spark, texts, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("store"))
    write(spark, base, texts)
    pages = [(1, "a", PAGE), (2, "b", None), (3, None, ""), (4, "d", PAGE.replace("First", "Été 🙂"))]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{base}/pages.parquet")
    rng = np.random.default_rng(3)
    vectors = [(i, v.astype(np.float32).tolist(), 0) for i, v in enumerate(rng.standard_normal((260, 8)))]
    spark.createDataFrame([*vectors, (300, None, 0), (350, [0.0] * 8, 0)], "vec_id long, embedding array<float>, label int").write.parquet(f"{base}/embeddings.parquet")
    return base


def sha(data):
    return hashlib.sha256(data).hexdigest()


def checksum(ids):
    return np.asarray(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def ids(texts):
    """Token ids of every text by the tokenizers library."""
    library = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    return {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def test_token_counts(spark, store, texts, ids):
    expected = {(i, len((t or "").encode()), len(ids[i]), len(ids[i]) > 512) for i, t in texts.items()}
    got = list(map(tuple, queries.token_counts(spark, store).collect()))
    assert set(got) == expected and len(got) == len(texts) and sum(r[3] for r in got) == 1


def test_shard_assignment(spark, store, texts, ids):
    rows = queries.shard_assignment(spark, store).collect()
    stated = {(i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode()), "bytes", None, len(ids[i])) for i, t in texts.items()}
    assert {(r.doc_id, r.size, r.text_crc32, r.law, r.grown_shard, r.tokens) for r in rows} == stated and len(rows) == len(texts)
    slots, shards = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        shards[texts[r.doc_id] or ""].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(40))
    # The copies of a text fill half a shard, and stay together.
    assert all(len(s) == 1 for s in shards.values())


def test_document_fingerprints(spark, store, texts):
    rows = {r.doc_id: r for r in queries.document_fingerprints(spark, store).collect()}
    order = sorted(texts, reverse=True)
    assert sorted(rows) == sorted(texts)
    for i, after in zip(order, order[1:] + order[:1], strict=True):
        r, changed = rows[i], edit(texts[i] or "", texts[after] or "")
        assert (r.n_chars, r.edited_sha256, r.edited_fingerprint) == (len(texts[i] or ""), sha(changed.encode()), PrefixHash(changed).fingerprint)
        assert r.near_edited == likeness(r.fingerprint, r.edited_fingerprint) and r.near_next == likeness(r.fingerprint, rows[after].fingerprint)
    assert len({r.fingerprint for r in rows.values()}) == len({t or "" for t in texts.values()})


@pytest.mark.parametrize(("query", "label", "parts", "unseen"), [(queries.toxicity_scores, toxic, 5, 0), (queries.quality_scores, good, 3, 1)])
def test_scores_never_see_held_out_labels(spark, store, texts, tmp_path, query, label, parts, unseen):
    def held_out(i):
        return zlib.crc32(str(i).encode()) % parts == unseen

    rows = query(spark, store).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all(r.held_out == held_out(r.doc_id) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    judged = [r.predicted == label(r.doc_id) for r in rows if r.held_out and r.doc_id < 900]
    assert sum(judged) > 0.95 * len(judged) > 100
    write(spark, str(tmp_path), texts, lambda i, value: 1 - value if held_out(i) else value)
    assert {r.doc_id: r.score for r in query(spark, str(tmp_path)).collect()} == pytest.approx({r.doc_id: r.score for r in rows})


def test_personal_data(spark, store, texts):
    rows = queries.personal_data(spark, store).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        spans = plain_spans(texts[r.doc_id] or "")
        kinds = Counter(kind for kind, *_ in spans)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(kinds[k] for k in ("email", "ip", "card", "phone"))
        listed = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert r.base_sha256 == sha(",".join(listed).encode())
        found = [s for s in r.spans.split(",") if s]
        assert [s for s in found if not s.startswith("term:")] == listed and found == sorted(found, key=lambda s: int(s.split(":")[1]))


def test_page_texts(spark, store):
    rows = {r.page_id: (r.url, r.text, r.n_chars) for r in queries.page_texts(spark, store).collect()}
    other = main_text(PAGE).replace("First", "Été 🙂")
    assert rows == {1: ("a", main_text(PAGE), len(main_text(PAGE))), 2: ("b", "", 0), 3: (None, "", 0), 4: ("d", other, len(other))}


def test_near_duplicate_groups(spark, store, texts):
    keys = sorted(texts)
    prints = [simhash(texts[i] or "", 3) & (1 << 64) - 1 for i in keys]
    distinct = sorted(set(prints), key=prints.index)
    # Groups are named after the first of their fingerprints, so after their least key.
    group = dict(zip(distinct, least_reachable(distinct), strict=True))
    expected = {(i, f"{p:016x}", keys[prints.index(distinct[group[p]])]) for i, p in zip(keys, prints, strict=True)}
    got = list(map(tuple, queries.near_duplicate_groups(spark, store).collect()))
    assert set(got) == expected and len(got) == len(keys)


def test_packed_sequences(spark, store, ids):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, store).collect():
        pieces[r.doc_id].append((r.start, r.length, r.ids_crc32, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(ids)
    for i, parts in pieces.items():
        whole, at = [*ids[i], 1], 0
        for start, length, crc, total in sorted(parts):
            assert (start, crc, total) == (at, zlib.crc32(checksum(whole[at : at + length])), len(whole))
            at += length
        assert at == len(whole)
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)]).tolist()
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_nearest_vectors(spark, store):
    vectors = {r.vec_id: np.array(r.embedding, float) for r in queries.embeddings(spark, store).where("vec_id < 260").collect()}
    expected = []
    for q in range(0, 260, 50):
        near = sorted((-float(vectors[q] @ v / np.linalg.norm(vectors[q]) / np.linalg.norm(v)), i) for i, v in vectors.items() if i != q)[:5]
        expected += [(q, k, i, -s) for k, (s, i) in enumerate(near, 1)]
    got = sorted(map(tuple, queries.nearest_vectors(spark, store).collect()))
    assert [r[:3] for r in got] == [r[:3] for r in expected] and [r[3] for r in got] == pytest.approx([r[3] for r in expected], abs=1e-12)


def test_bpe_round_trip(spark, store, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = {i: library.encode_ordinary(t or "") for i, t in texts.items()}
    expected = {(i, len(e), sha(checksum(e)), sha((texts[i] or "").encode())) for i, e in encoded.items()}
    got = list(map(tuple, queries.bpe_round_trip(spark, store).collect()))
    assert set(got) == expected and len(got) == len(texts)
