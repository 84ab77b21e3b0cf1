"""Exports, replicas, archives, rollbacks, newsletter weeks and facets on a few rows made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidemark.functions.text import first_nonempty, strip_newlines
from tidemark.operators.links import expand_facets
from tidemark.operators.ranking import global_positions
from tidemark.plans import run_jobs
from tidemark.session import new_job_dir
from tidemark.sources.schemas import TABLES

DAY = dt.datetime(2024, 4, 1)


def root_of(spark, **rows):
    """A set of tables in which those not named are empty."""
    return {name: spark.createDataFrame([tuple(row.get(f) for f in schema.fieldNames()) for row in rows.get(name, [])], schema)
            for name, schema in TABLES.items()}


def run(run_id, day, status="committed", size_kb=0, source="s"):
    return dict(source=source, run_id=run_id, run_ts=DAY + dt.timedelta(day), status=status, size_kb=size_kb)


def rows_of(df, *columns):
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=repr)


def test_json_lines_keep_nulls_and_the_order_of_fields(spark):
    full = dict(source="s", run_id="r1", id="7", link="l", title='"quoted"', desc="two\nlines", listedby="Ann", price="$5",
                coords=(42.5, -71.0), posted=DAY, updated=DAY, attrs=["2BR", "cats"], image_urls=[])
    root = root_of(spark, run_log=[run("r1", 0), run("r2", 1, "failed")],
                   feed_listings=[full, dict(source="s", run_id="r1", link="bare"), dict(source="s", run_id="r2", link="of a failed run")])
    lines = [json.loads(row.line) for row in run_jobs.export_feed_json(spark, root).collect()]
    names = ["id", "link", "title", "desc", "listedby", "price", "coords", "posted", "updated", "begin", "end", "attrs", "image_urls"]
    assert all(list(line) == names for line in lines)
    time = "2024-04-01T00:00:00+00:00"
    assert sorted(lines, key=lambda x: x["link"]) == [
        dict.fromkeys(names) | {"link": "bare"},
        dict(id="7", link="l", title='"quoted"', desc="two\nlines", listedby="Ann", price="$5", coords=["42.5", "-71.0"],
             posted=time, updated=time, begin=None, end=None, attrs=["2BR", "cats"], image_urls=[]),
    ]


def test_replica_gets_the_newest_version_that_it_lacks(spark):
    root = root_of(spark, time_marks=[dict(source="s", run_id=r, scope=f"scope of {r}", watermark=DAY) for r in ("r1", "r2")],
                   url_marks=[dict(source="t", run_id="r1", rank=i, url=f"u{i}") for i in (1, 2)])
    replica = spark.createDataFrame([("t", "r1"), ("s", "r1")], "source string, run_id string")
    out = new_job_dir(spark, "replica")
    assert rows_of(run_jobs.replicate_missing_state(spark, root, replica, out)) == [("s", "r2")]
    assert rows_of(spark.read.parquet(f"{out}/time"), "source", "run_id", "scope") == [("s", "r2", "scope of r2")]
    assert rows_of(run_jobs.replicate_missing_state(spark, root)) == [("s", "r2"), ("t", "r1")]


@pytest.mark.parametrize("capacity_kb, archived", [(2_900, True), (3_000, False)])
def test_old_runs_are_archived_once_they_exceed_their_share(spark, capacity_kb, archived):
    # Only r1 and r2 are committed and at least 20 days older than the current run r5; they take 30 KB.
    runs = [run("r1", 0, size_kb=10), run("r2", 10, size_kb=20), run("r3", 5, "failed", 500), run("r4", 11, size_kb=500), run("r5", 30, size_kb=500)]
    root = root_of(spark, run_log=runs, feed_listings=[dict(source="s", run_id=r["run_id"], link=f"{r['run_id']} {i}") for r in runs for i in (1, 2)])
    out = new_job_dir(spark, "archive")
    plan = rows_of(run_jobs.archive_old_runs(spark, root, capacity_kb, out))
    status = {row.run_id: row.status for row in spark.read.parquet(f"{out}/runs").collect()}
    expected = {r["run_id"]: r["status"] for r in runs}
    if archived:
        assert plan == [("s", "r1", "r2", "r1..r2", 2, 30)]
        assert rows_of(spark.read.parquet(f"{out}/archives"), "archive_name", "link") == [("r1..r2", x) for x in ("r1 1", "r1 2", "r2 1", "r2 2")]
        expected |= {"r1": "archived", "r2": "archived"}
    else:
        assert plan == []
    assert status == expected


def test_rollback_takes_the_state_of_the_run_back(spark):
    marks = [dict(source=s, run_id=r, scope="a", watermark=DAY) for s in "st" for r in ("r1", "r2")]
    root = root_of(spark, run_log=[run(r, i, source=s) for s in "st" for i, r in enumerate(("r1", "r2"))], time_marks=marks)
    out = new_job_dir(spark, "rollback")
    assert rows_of(run_jobs.rollback_run(spark, root, "s", out), "source", "run_id", "status") == [("s", "r1", "committed"), ("s", "r2", "rolled_back")]
    assert rows_of(spark.read.parquet(f"{out}/time_marks.parquet"), "source", "run_id") == [("s", "r1"), ("t", "r1"), ("t", "r2")]


def test_every_facet_of_a_seed_is_a_scope_once(spark):
    seeds = spark.createDataFrame([("s", DAY, "https://c.example/search/apa?b=1", ["2", "1"]), ("s", DAY, "https://c.example/search/apa?b=1", ["2"]),
                                   ("s", DAY, "https://c.example/search/roo", []), ("s", DAY, "https://c.example/search/sub", None)],
                                  "source string, run_ts timestamp, request_url string, facets array<string>")
    assert rows_of(expand_facets(seeds), "facet", "scope") == [
        ("1", "https://c.example/search/apa?b=1&nh=1"), ("2", "https://c.example/search/apa?b=1&nh=2"),
        (None, "https://c.example/search/roo"), (None, "https://c.example/search/sub")]


@pytest.mark.parametrize("partitions", [1, 7])
def test_positions_count_all_rows_in_order(spark, partitions):
    rows = spark.range(1_000).select((F.col("id") * 7919 % 1_000).alias("n"), (F.col("id") % 3 == 0).alias("last")).repartition(5)
    got = global_positions(rows, ["last", "n"], partitions).orderBy("position").collect()
    assert [row.position for row in got] == list(range(1, 1_001))
    assert [(row["last"], row.n) for row in got] == sorted((row["last"], row.n) for row in got)
    assert global_positions(rows.limit(0), ["n"], partitions).count() == 0


def test_small_text_rules(spark):
    row = spark.createDataFrame([("a\n b\r\n", "", None, "c")], "x string, empty string, missing string, other string").select(
        strip_newlines(F.col("x")), first_nonempty(F.col("empty"), F.col("other")), first_nonempty(F.col("missing"), F.col("other")),
        first_nonempty(F.col("other"), F.col("x")), first_nonempty(F.col("empty"), F.col("missing"))).first()
    assert tuple(row) == ("a b\r", "c", "c", "c", None)
