"""What stages of the corpus pipeline keep and change, on small rows made up for the test."""

import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from payline.llm.queries import tokenizer_file

PLAIN = ["river", "stone", "garden", "winter", "letter", "music", "bread", "window", "harbour", "lantern"]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
# Columns named like those that the stages work with.
CLASHING = f"{COLUMNS}, fingerprint int, score string, ids int, entry string, terms int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    rows = []
    for i in range(400):
        words = rng.choices(PLAIN, k=40)
        if i % 4 == 0:
            words[7] = rng.choice(["blasted", "blastes", "blaster"])
        rows.append((i, " ".join(words)))
    rows += [(500, rows[1][1]), (501, rows[1][1]), (502, f"{rows[3][1]} Write to q@mail.example"), (503, None), (504, "")]
    return [(i, t, "en", "made up", len(t or "")) for i, t in rows]


@pytest.fixture(scope="module")
def store(spark, rows, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{base}/labels.parquet")
    return base


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, 1, "x", 2, "y", 3) for r in rows], CLASHING).repartition(3)


def test_toxic_documents_go_and_others_stay_as_they_are(spark, docs, store):
    kept = corpus_pipeline.drop_toxic(spark, docs, store)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[0]) == sorted((tuple(r) for r in docs.collect() if r.doc_id % 4 or r.doc_id >= 400), key=lambda r: r[0])


def test_one_of_each_group_of_copies_stays(spark):
    rows = [(7, "the same words here"), (2, "The same  words HERE"), (2, "The same  words HERE"), (5, "quite another text stands here"), (None, "the same words here"), (9, None), (8, "")]
    docs = spark.createDataFrame([(i, t, 1, "en") for i, t in rows], "doc_id long, text string, fingerprint int, entry string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(2, "The same  words HERE"), (5, "quite another text stands here"), (8, "")]


def test_personal_data_is_blanked_and_lengths_follow(spark, docs, rows):
    clean = corpus_pipeline.blank_personal_data(spark, docs, "")
    assert clean.schema.names == docs.schema.names and [f.dataType for f in clean.schema] == [f.dataType for f in docs.schema]
    texts = {r.doc_id: r for r in clean.collect()}
    assert len(texts) == len(rows) and "@" not in texts[502].text
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in texts.values())
    assert all(texts[i].text == t for i, t, *_ in rows if i < 500)


def test_stages_take_an_empty_table(spark, docs, store):
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs.limit(0), store)
        assert result.count() == 0 and (name == "packing" or result.columns == docs.columns)


def test_the_whole_pipeline_packs_what_its_stages_keep(spark, store, rows):
    pieces = defaultdict(list)
    for r in corpus_pipeline.run(spark, store).collect():
        pieces[r.doc_id] += [(r.start, list(memoryview(bytes(r.ids)).cast("I")))]
    texts = {i: t or "" for i, t, *_ in rows}
    # Toxic documents, copies of document 1 and one of the two empty documents are gone.
    assert set(pieces) == {i for i in texts if i < 400 and i % 4} | {502, 503}
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    for i in set(pieces) - {502}:
        assert [x for _, part in sorted(pieces[i]) for x in part] == [*library.encode(texts[i], add_special_tokens=False).ids, 1]
