"""Pipeline stages on documents made up for the tests: nothing depends on partitions, and repeated ids harm nobody."""

import random

import pytest

import corpus_pipeline
from tidemark.llm import common, quality_rules

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def session(spark):
    return common.prepare(spark)


def sentence(rng, words):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(words))


def test_common_lines_stay_with_one_document_in_any_partitioning(session):
    rng = random.Random(3)
    shared = "this very long line stands in all documents of the host and makes up nearly all of the words that each of them has"
    texts = [(i, f"{shared}\n{sentence(rng, 3)}") for i in range(7, 50)]
    # The first document comes twice, once more under another id, and its id also belongs to another text.
    texts += [texts[0], (60, texts[0][1]), (7, sentence(rng, 40)), (None, f"{shared}\n{sentence(rng, 3)}"), (None, None)]
    rows = [(i, t, "en", "host", 0) for i, t in texts]
    found = []
    for parts in (1, 5, 7):
        rng.shuffle(rows)
        docs = session.createDataFrame(rows, SCHEMA).repartition(parts)
        found.append(sorted(((r.doc_id, r.n_words, r.kept) for r in quality_rules.apply_quality_rules(docs).collect()), key=repr))
        left = corpus_pipeline.quality_rules(session, docs, "")
        assert sorted((r.doc_id, r.text) for r in left.collect()) == sorted([texts[0], texts[0], (7, texts[45][1])])
    assert found[0] == found[1] == found[2]


def test_near_dedup_takes_only_the_copy_among_texts_with_one_id(session):
    rng = random.Random(4)
    first, other = sentence(rng, 80), sentence(rng, 80)
    rows = [(1, first), (2, first + " end"), (2, other), (3, other + " end"), (4, ""), (None, first), (5, None)]
    docs = session.createDataFrame([(i, t, "en", "host", 0) for i, t in rows], SCHEMA)
    left = {(r.doc_id, r.text) for r in corpus_pipeline.near_dedup(session, docs, "").collect()}
    assert left == {(1, first), (2, other), (4, ""), (None, first), (5, None)}


def test_line_dedup_keeps_the_columns_and_drops_what_is_left_empty(session):
    rng = random.Random(5)
    line = sentence(rng, 20)
    docs = session.createDataFrame([(1, f"{line}\nmore here", "en", "a", 5), (2, line, None, "b", 5), (3, f"own words\n{line}", "de", None, 5), (4, None, "x", "y", None)], SCHEMA)
    left = corpus_pipeline.line_dedup(session, docs, "")
    assert left.columns == docs.columns
    assert {(r.doc_id, r.text, r.n_chars) for r in left.collect()} == {(1, f"{line}\nmore here", len(line) + 10), (3, "own words", 9), (4, None, None)}


def test_quality_classifier_and_packing(session, tmp_path):
    rng = random.Random(6)
    docs = [(i, sentence(rng, 60) if i % 2 else "buy now!!! $$$ " * 20, "en", "host", 0) for i in range(200)]
    session.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.quality_classifier(session, session.createDataFrame(docs, SCHEMA), str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == set(range(1, 200, 2)) and kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {r.doc_id for r in corpus_pipeline.packing(session, kept, "").collect()} == set(range(1, 200, 2))
