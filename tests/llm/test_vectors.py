"""Clusters and short codes of vectors, compared with plain loops over exact integers."""

import hashlib
import random

import numpy as np
import pytest

from payline.llm import clustering, part_codes, queries


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    centres = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(9)]
    out = [(i, [x + rng.gauss(0, 0.2) for x in rng.choice(centres)], rng.choice([0, 1, None])) for i in range(400)]
    out += [(400 + i, out[7][1], 1) for i in range(200)]
    odd = [None, [None] * 64, [0.5] * 63 + [float("nan")], [0.5] * 63 + [float("-inf")]]
    return out + [(900 + i, v, 2) for i, v in enumerate(odd)] + [(7, out[7][1], None)]


@pytest.fixture(scope="module")
def store(spark, rows, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("vectors"))
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    frame.repartition(5).write.parquet(f"{base}/embeddings.parquet")
    return base


def whole(vector, scale):
    return [int(np.floor(float(np.float32(x)) * scale)) for x in vector]


def usable(rows):
    return [(i, v, label) for i, v, label in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)]


def lloyd(vectors, centroids, rounds):
    """Lloyd's method as it is written down; returns the nearest centroid and distance of each vector, and the centroids."""
    for left in range(rounds, -1, -1):
        distances = [[sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids] for v in vectors]
        best = [d.index(min(d)) for d in distances]
        if not left:
            return best, [min(d) for d in distances], centroids
        members = [[v for v, b in zip(vectors, best, strict=True) if b == c] for c in range(len(centroids))]
        centroids = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else old for m, old in zip(members, centroids, strict=True)]


def test_coefficients_keep_distances_and_order():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-900, 900, (50, 64))
    coefficients = clustering.transform(vectors)
    assert (((coefficients[:, None] - coefficients) ** 2).sum(-1) == 64 * ((vectors[:, None] - vectors) ** 2).sum(-1)).all()
    ties = np.concatenate([coefficients[:5], coefficients[:5]])
    best, distance = clustering.nearest_centroids(coefficients, ties)
    assert (best < 5).all() and not distance[:5].any()


def test_clusters_match_plain_rounds(spark, rows, store):
    kept = usable(rows)
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:8]
    best, distance, centroids = lloyd([whole(v, 1024) for _, v, _ in kept], [whole(v, 1024) for _, v, _ in first], 10)
    sums = [sum(d for b, d in zip(best, distance, strict=True) if b == c) for c in range(8)]
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    expected = [(i, b, d, sums[b], sum(distance), sha[b]) for (i, *_), b, d in zip(kept, best, distance, strict=True)]
    assert sorted(map(tuple, queries.vector_clusters(spark, store).collect())) == sorted(expected)


def test_codes_match_plain_rounds(spark, rows, store):
    kept = usable(rows)
    vectors = [whole(v, 4096) for _, v, _ in kept]
    first = [whole(v, 4096) for _, v in sorted((i, v) for i, v, _ in kept)[:16]]
    codes, errors, books = [""] * len(kept), [0] * len(kept), []
    for at in range(0, 64, 8):
        best, distance, book = lloyd([v[at : at + 8] for v in vectors], [v[at : at + 8] for v in first], 6)
        codes = [c + f"{b:02x}" for c, b in zip(codes, best, strict=True)]
        errors = [e + d for e, d in zip(errors, distance, strict=True)]
        books += [x for entry in book for x in entry]
    sums = {label: sum(e for e, r in zip(errors, kept, strict=True) if r[2] == label) for label in (0, 1, None)}
    sha = hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()
    expected = [(i, c, e, sums[label], sha) for (i, _, label), c, e in zip(kept, codes, errors, strict=True)]
    assert sorted(map(tuple, queries.vector_codes(spark, store).collect())) == sorted(expected)


def test_few_vectors_and_none(spark, rows):
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, code int, cluster int")
    for n in (0, 3):
        some = frame.where(f"vec_id < {n}")
        clusters, centroids = clustering.cluster_vectors(some)
        assert sorted(r.distance for r in clusters.collect()) == [0] * n and len(centroids) == n
        coded = part_codes.encode(some, part_codes.fit_codebooks(some))
        assert [r.error for r in coded.collect()] == [0] * n and set(coded.columns) == {*some.columns, "error"}
    with pytest.raises(ValueError, match="can't be cut"):
        part_codes.fit_codebooks(frame, positions=7)


def test_fitting_codebooks_needs_no_more_tasks_each_round(spark, monkeypatch):
    from payline.llm import part_codes

    tasks, update = [], part_codes.updated_books
    monkeypatch.setattr(part_codes, "updated_books", lambda members, books: tasks.append(members.rdd.getNumPartitions()) or update(members, books))
    rows = spark.range(300).selectExpr("id as vec_id", "transform(sequence(1, 16), i -> cast(sin(id * i) as float)) as embedding")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        part_codes.fit_codebooks(rows, rounds=4)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(tasks) == 4 and max(tasks) <= spark.sparkContext.defaultParallelism
