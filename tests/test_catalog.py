"""Catalog loads and repairs on a few records made up for the tests."""

import datetime as dt

from tidemark.plans import catalog_jobs as C
from tidemark.session import new_job_dir
from tidemark.sources.schemas import TABLES

DAY = dt.datetime(2024, 4, 1)


def tables(spark, **rows):
    def frame(name, values):
        schema = TABLES[name]
        return spark.createDataFrame([tuple(v.get(f) for f in schema.fieldNames()) for v in values], schema)

    return {name: frame(name, values) for name, values in rows.items()}


def written(spark, root, out):
    return {name: C.read_catalog(spark, root, out, name) for name in C.CATALOG_TABLES}


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def listing(id, run="r2", **more):
    return dict(source="s", run_id=run, id=id, link=f"l{id}", title="t", price="$1", posted=DAY, updated=DAY) | more


def test_refresh_adds_updates_and_settles(spark):
    root = tables(
        spark,
        run_log=[dict(source="s", run_id=r, run_ts=DAY + dt.timedelta(i), status=x) for i, (r, x) in enumerate([("r1", "committed"), ("r2", "committed"), ("r3", "staged")])],
        feed_listings=[listing("1"), listing("1", updated=None, price="$9"), listing("2", price="$2"), listing("2", price="$3"), listing("3"),
                       listing("new"), listing("new"), listing(None), listing("5", posted=None), listing("old", run="r1"), listing("6", title=None)],
        catalog_records=[dict(id="1", shard=0, link="l1", title="t", price="$1", posted=DAY), dict(id="2", shard=1, link="l2", title="t", price="$1", posted=DAY),
                         dict(id="2", shard=2, link="l2", title="t", price="$3", posted=DAY), dict(id="9", shard=3, link="l9", title=None, price=None, posted=DAY),
                         dict(id="6", shard=4, link="l6", title=None, price="$1", posted=DAY)],
        catalog_index=[dict(shard=0, index_name="score", id="1", score=1.0)])
    out = new_job_dir(spark, "refresh")
    found = C.refresh_catalog(spark, root, out).collect()
    assert {(r.shard, r.id): r.change for r in found if r.change != "added"} == {(0, "1"): "kept", (1, "2"): "updated", (2, "2"): "kept", (3, "9"): "kept", (4, "6"): "kept"}
    assert sorted(r.id for r in found if r.change == "added") == ["3", "new"]
    assert {r.price for r in found if r.id == "2"} == {"$3"}
    after = written(spark, root, out)
    assert {(r.id, r.index_name) for r in after["catalog_index"].collect()} == {("1", "score"), ("3", "score"), ("new", "score")}
    again = C.refresh_catalog(spark, root | after)
    assert {r.change for r in again.collect()} == {"kept"} and rows_of(again.drop("change")) == sorted((tuple(r)[:-1] for r in found), key=repr)


def test_repair_leaves_one_record_per_link_in_reach_of_the_sweep(spark):
    post = "https://x.classifieds.example/apa/77.html"
    root = tables(
        spark,
        catalog_records=[dict(id="5", shard=0, link=post, posted=DAY + dt.timedelta(3)), dict(id="77", shard=9, link=post, posted=DAY),
                         dict(id="a", shard=1, link="x", posted=DAY), dict(id="b", shard=1, link="x", posted=DAY + dt.timedelta(1)), dict(id="c", shard=2, link="y", posted=DAY)],
        catalog_index=[dict(shard=0, index_name="score", id="5", score=1.0), dict(shard=1, index_name="score", id="b", score=2.0),
                       dict(shard=1, index_name="price", id="b", score=3.0), dict(shard=2, index_name="price", id="gone", score=3.0), dict(shard=2, index_name="price", id="c", score=4.0)])
    out = new_job_dir(spark, "repair")
    found = {(r.shard, r.index_name, r.id): r.change for r in C.repair_catalog(spark, root, out).collect()}
    assert found == {(9, "score", "77"): "added", (1, "score", "b"): "kept", (1, "price", "b"): "kept", (2, "price", "c"): "kept", (2, "score", "c"): "added"}
    after = written(spark, root, out)
    assert {(r.shard, r.id) for r in after["catalog_records"].collect()} == {(9, "77"), (1, "b"), (2, "c")}
    assert {r.change for r in C.repair_catalog(spark, after).collect()} == {"kept"}
