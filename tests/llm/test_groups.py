"""Near duplicates, shards, fingerprints and vector search, compared with brute force on small rows."""

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import xxhash

from payline.llm import neighbours
from payline.llm.components import connected_components
from payline.llm.neighbours import nearest
from payline.llm.prefix_hashes import PrefixHash, edit, fingerprint_with_next, likeness, span_length
from payline.llm.sharding import assign_shards, sized
from payline.llm.simhash import fingerprint_links, link_fingerprints, near_duplicates, one_per_group, simhash


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [words(rng, rng.randint(1, 60)) for _ in range(60)]
    texts += [t + " extra" for t in texts[:20]] + texts[:10] * 3 + [None, "", " \n ", "One", "one", "é" * 5000]
    return [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (None, texts[4]), (None, "alone here now then")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, fingerprint int, root string").repartition(4)


def alike(a, b):
    return likeness(PrefixHash(a).fingerprint, PrefixHash(b).fingerprint)


def least_reachable(values):
    """Least index that each value reaches over links of two bits or fewer."""
    group = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= 2 and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_simhash_by_its_definition():
    text = "A b\tC d  e É"
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in ("a b c", "b c d", "c d e", "d e É")]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash(text, 3) & (1 << 64) - 1 == expected
    assert simhash(" ", 3) == 0 and simhash("A b", 3) & (1 << 64) - 1 == xxhash.xxh64_intdigest(b"a b", 42)


def test_links_find_every_close_fingerprint(spark):
    rng = random.Random(1)
    values = [0, -1]
    for _ in range(40):
        base = rng.getrandbits(64) - (1 << 63)
        values.append(base)
        for _ in range(4):
            base ^= sum(1 << b for b in rng.sample(range(63), rng.randint(1, 4)))
            values.append(base)
    group = least_reachable([v & (1 << 64) - 1 for v in values])
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    roots = {r.fingerprint: r.root for r in link_fingerprints(frame).collect()}
    assert len({(group[i], roots[v]) for i, v in enumerate(values)}) == len(set(group)) == len(set(roots.values()))


def test_crowds_of_near_copies_are_linked_without_all_pairs(spark):
    near = [sum(1 << b for b in bits) for high in range(32, 64) for bits in ([high], [high, 3], [high, 40 if high != 40 else 41])]
    near += [(1 << 20) | (a << 32) for a in range(600)]
    near = sorted({v - (1 << 64) if v >> 63 else v for v in near})
    frame = spark.createDataFrame([(v,) for v in near], "fingerprint long")
    links = {(r.a, r.b) for r in fingerprint_links(frame).collect()}
    assert all(0 < ((a ^ b) & (1 << 64) - 1).bit_count() <= 2 for a, b in links) and len(links) < 70 * len(near)
    group = least_reachable([v & (1 << 64) - 1 for v in near])
    roots = {r.fingerprint: r.root for r in link_fingerprints(frame).collect()}
    assert len({(group[i], roots[v]) for i, v in enumerate(near)}) == len(set(group)) == len(set(roots.values()))


def test_near_duplicate_groups(docs, rows):
    prints = [simhash(t or "", 3) & (1 << 64) - 1 for _, t in rows]
    least = defaultdict(lambda: math.inf)
    group = least_reachable(prints)
    for g, (i, _) in zip(group, rows, strict=True):
        least[g] = min(least[g], math.inf if i is None else i)
    expected = Counter((i, None if least[g] == math.inf else least[g]) for g, (i, _) in zip(group, rows, strict=True))
    assert Counter((r.doc_id, r.component_id) for r in near_duplicates(docs).collect()) == expected
    kept = one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert near_duplicates(docs.limit(0)).count() == one_per_group(docs.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.root for r in connected_components(edges, "a", "b").collect()}
    assert found == {i: 0 for i in range(1, 201)} | {501: 500}


def test_shards_are_balanced_gapless_and_keep_groups(spark):
    rng = random.Random(2)
    texts = [words(rng, rng.randint(5, 80)) for _ in range(1500)] + ["one text that a third of all rows have " * 3] * 750 + [None, ""]
    # Fills three quarters of a shard, so it needn't be split.
    texts += [words(rng, 40)] * 200
    frame = spark.createDataFrame([(i, t, len(t or "") // 4) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    out = assign_shards(sized(frame, "n", 16), 8).collect()
    assert len(out) == len(texts)
    load, slots, groups = Counter(), defaultdict(list), defaultdict(set)
    for r in out:
        load[r.shard] += r.size
        slots[r.shard].append(r.slot)
        groups[r.text_key].add(r.shard)
    assert set(load) == set(range(8)) and max(load.values()) < 1.02 * min(load.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(g) > 1 for g in groups.values()) == 1
    assert assign_shards(sized(frame.limit(0), "n", 16), 8).count() == 0


def test_span_hashes_and_common_extensions():
    a, b = PrefixHash("xxhello world, again"), PrefixHash("hello world! again")
    assert a.span(2, 11) == b.span(0, 11) and a.span(2, 12) != b.span(0, 12)
    assert a.common_extension(b, 2, 0) == 11 and a.common_extension(a) == a.size and b.common_extension(PrefixHash("")) == 0
    text = "".join(map(chr, np.random.default_rng(1).integers(97, 123, 5000)))
    same, half = PrefixHash(text), PrefixHash(text[:2500] + "!" * 2500)
    assert same.fingerprint == PrefixHash(text).fingerprint != half.fingerprint
    assert alike(text, text) == 1.0 > alike(text, text[:2500] + "!" * 2500) > 0.4 > 0.1 > alike(text, text[::-1])
    assert alike("", "") == 1.0 and alike("", text) == 0.0


@pytest.mark.parametrize("text", ["ab", "abcde", "quick brown foxes ju", "sphinx of black quartz, judge my vow"])
def test_half_of_a_short_text_counts(text):
    other = "0123456789" * 5
    assert 0.3 < alike(text, edit(text, other)) < 0.7
    assert alike(text, other) == 0.0 and alike(text, text) == 1.0


def test_likeness_is_near_the_exact_share_of_common_spans():
    rng = random.Random(8)
    for size, other_size in [(6, 9), (20, 31), (57, 162), (120, 100), (127, 3000), (400, 500), (3000, 2500)]:
        for kept in (0.0, 0.3, 0.8):
            a = words(rng, size // 5 + 1)[:size]
            b = (a[: int(kept * size)] + words(rng, other_size // 5 + 1))[:other_size]
            n = span_length(min(len(a), len(b)))
            one, two = ({t[i : i + n] for i in range(len(t) - n + 1)} for t in (a, b))
            assert abs(alike(a, b) - 2 * len(one & two) / (len(one) + len(two))) < 0.25


def test_fingerprints_meet_the_next_document(docs, rows):
    with_keys = [(i, t or "") for i, t in rows if i is not None and i != 3]
    frame = docs.where("doc_id != 3")
    ordered = sorted(with_keys, reverse=True)
    out = {r.doc_id: r for r in fingerprint_with_next(frame).collect()}
    assert len(out) == len(with_keys)
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        assert out[i].edited_sha256 == hashlib.sha256(edit(text, following).encode()).hexdigest()
        assert out[i].n_chars == len(text) and 0 <= out[i].near_edited <= 1
        assert out[i].near_next == likeness(out[i].fingerprint, PrefixHash(following).fingerprint)
    assert fingerprint_with_next(docs).count() == len(rows)
    assert fingerprint_with_next(docs.limit(0)).count() == 0
    single = fingerprint_with_next(frame.where("doc_id = 5")).collect()
    assert len(single) == 1 and single[0].near_next == 1.0


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [list(map(float, v.astype(np.float32))) for v in rng.standard_normal((300, 16))]
    vectors += [vectors[0]] * 40 + [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    frame = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)] + [(9, vectors[9], "again")], "vec_id long, embedding array<float>, score string")
    good = {i: np.array(v, float) for i, v in enumerate(vectors[:340])}
    expected = {}
    for q in range(0, 340, 20):
        near = sorted((-float((good[q] * v).sum() / (np.sqrt((v * v).sum()) * np.sqrt((good[q] ** 2).sum()))), i) for i, v in good.items() if i != q)[:5]
        expected |= {(q, k + 1): i for k, (_, i) in enumerate(near)}
    got = nearest(frame.where("vec_id % 20 = 0"), frame, 5).collect()
    assert {(r.query_id, r.rank): r.vec_id for r in got} == expected
    assert nearest(frame.limit(0), frame, 5).count() == 0


def test_nearest_vectors_with_repeated_null_and_parallel_rows(spark):
    base = (np.random.default_rng(5).integers(-9, 10, (30, 8)) + 0.5).tolist()
    rows = list(enumerate(base))
    rows += [(100 + i, [x * 2.0**i for x in base[0]]) for i in range(9)]  # equal cosines: ties go to the smaller key
    rows += [(3, base[4]), (200, base[0][:5]), (201, base[1][:5])]
    frame = spark.createDataFrame([*rows, *rows[:10], (None, base[0])], "vec_id long, embedding array<double>")
    expected = defaultdict(dict)
    for q, a in rows:
        scores = [(-float(np.dot(a, v) / np.linalg.norm(a) / np.linalg.norm(v)), i) for i, v in rows if i != q and len(v) == len(a)]
        for s, i in sorted((round(s, 12), i) for s, i in scores)[:4]:
            expected[q][i] = min(s, expected[q].get(i, 2))
    expected = {(q, rank): i for q, near in expected.items() for rank, (_, i) in enumerate(sorted((s, i) for i, s in near.items())[:4], 1)}
    got = nearest(frame, frame, 4).collect()
    assert len(got) == len(expected) and {(r.query_id, r.rank): r.vec_id for r in got} == expected


def test_few_cosines_are_computed_exactly(monkeypatch):
    pairs, exact = [], neighbours.exact_cosines
    monkeypatch.setattr(neighbours, "exact_cosines", lambda a, b: pairs.append(len(b)) or exact(a, b))
    vectors = list(np.random.default_rng(6).standard_normal((1000, 24)))
    rows = pd.DataFrame({"id": range(1000), "vector": vectors})
    found = neighbours.search_block(rows[:100], rows, 5)
    assert len(found) == 500 and sum(pairs) < 600


def test_counting_vectors_shuffles_none(spark, monkeypatch):
    frame = spark.range(300).selectExpr("id as vec_id", "transform(sequence(1, 8), i -> cast(sin(id * i + 1) as float)) as embedding")
    plans, count = [], type(frame).count
    monkeypatch.setattr(type(frame), "count", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or count(df))
    nearest(frame, frame, 3)
    assert len(plans) == 2 and not any("Exchange" in plan for plan in plans)
