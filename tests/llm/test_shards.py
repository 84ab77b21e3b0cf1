"""Shards of documents: order, balance and completeness, on rows made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm import common, shards


@pytest.fixture(scope="module")
def session(spark):
    return common.prepare(spark)


def documents(session, rows):
    return session.createDataFrame([(i, t, "s", 7) for i, t in rows], "doc_id long, text string, shard string, size int").repartition(5)


def narrow(frame):
    return frame.select("doc_id", shards.text_size("text").alias("size"))


def test_shards_are_contiguous_and_balanced(session):
    random.seed(5)
    rows = [(i, random.choice([None, "", "é", "x" * random.randrange(400)])) for i in range(900)]
    rows += [(17, "same id " * 20)] * 400 + [(None, "no id")] * 3
    placed = shards.assign_shards(narrow(documents(session, rows)), 8).collect()
    size = [len((t or "").encode()) + 1 for _, t in rows]
    assert sorted(r.size for r in placed) == sorted(size)
    placed.sort(key=lambda r: (r.shard, r.slot))
    ids = [-1 if r.doc_id is None else r.doc_id for r in placed]
    assert ids == sorted(ids)
    for shard in range(8):
        inside = [r for r in placed if r.shard == shard]
        assert [r.slot for r in inside] == list(range(len(inside)))
        assert abs(sum(r.size for r in inside) - sum(size) / 8) <= max(size)


def test_long_and_few_documents(session):
    placed = shards.assign_shards(narrow(documents(session, [(1, "a"), (2, "x" * 100_000), (3, None)])), 4).orderBy("doc_id").collect()
    assert [(r.shard, r.slot) for r in placed] == [(0, 0), (2, 0), (3, 0)]
    assert shards.assign_shards(narrow(documents(session, [(1, "a")]).limit(0)), 4).collect() == []


def test_written_shards_hold_every_row(session, tmp_path):
    rows = [(i, f"text {i} " * (i % 9)) for i in range(200)] + [(5, "text"), (5, "text"), (None, None)]
    frame = documents(session, rows)
    shards.write_shards(frame, str(tmp_path / "out"), 4)
    back = session.read.parquet(str(tmp_path / "out"))
    key = lambda r: (r[0] is not None, r[0] or 0, r[1] or "")
    assert sorted(((r.doc_id, r.text) for r in back.collect()), key=key) == sorted(rows, key=key)
    sizes = back.groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("last"), F.countDistinct("slot").alias("slots")).collect()
    assert len(sizes) == 4 and all(r.n == r.last + 1 == r.slots for r in sizes)
