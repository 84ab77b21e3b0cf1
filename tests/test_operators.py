"""Operators on small invented rows: ordered cuts, state folds, sweeps, retention and rollback."""

import datetime as dt

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tidemark.operators import links as L
from tidemark.operators import sweep as SW
from tidemark.plans import ingest_jobs as I
from tidemark.plans import run_jobs as R

T0 = dt.datetime(2024, 4, 10, 12, 0)


def h(hour):
    return dt.datetime(2024, 4, 9, hour, 0) if hour is not None else None


def test_cut_nearby(spark):
    rows = [
        ("p1", [("11",), ("12",), ("13",), ("14",)], "13"),
        ("p2", [("21",), (None,), ("23",)], None),
    ]
    data = [(p, [{"pos": i, "pid": x[0], "href": None, "url": f"u{i}"} for i, x in enumerate(links)], ban) for p, links, ban in rows]
    df = spark.createDataFrame(data, "page string, links array<struct<pos:int,pid:string,href:string,url:string>>, ban_pid string")
    got = {r.page: [l.pid for l in r.kept] for r in L.cut_nearby_arrays(df).collect()}
    assert got == {"p1": ["11", "12"], "p2": ["21"]}


def test_sequence_stops_at_gap_last_page_and_empty_page(spark):
    link = "array<struct<pos:int,pid:string,href:string,url:string>>"
    def page(p, n, nxt):
        return ("s", T0, "sc", p, [{"pos": i, "pid": None, "href": None, "url": f"{p}-{i}"} for i in range(n)], nxt)
    schema = f"source string, run_ts timestamp, scope string, page_no int, kept {link}, next_url string"
    gap = spark.createDataFrame([page(0, 2, "n"), page(1, 1, "n"), page(3, 2, "n")], schema)
    assert [r.url for r in L.sequence_links(gap, True).orderBy("seq").collect()] == ["0-0", "0-1", "1-0"]
    last = spark.createDataFrame([page(0, 1, None), page(1, 1, "n")], schema)
    assert [r.seq for r in L.sequence_links(last, True).collect()] == [1]
    empty = spark.createDataFrame([page(0, 1, "n"), page(1, 0, "n"), page(2, 1, "n")], schema)
    assert [r.url for r in L.sequence_links(empty, True).collect()] == ["0-0"]
    assert sorted(r.url for r in L.sequence_links(empty, False).collect()) == ["0-0", "2-0"]


def _detail_rows(spark, rows):
    return spark.createDataFrame(
        [("metro_ny", T0, scope, seq, f"https://x.example/{scope}{seq}", cid, upd, desc) for scope, seq, cid, upd, desc in rows],
        "source string, run_ts timestamp, scope string, seq int, link string, capture_id bigint, updated timestamp, desc string",
    )


def test_watermark_cut_and_time_state(spark):
    rows = _detail_rows(spark, [
        ("a", 1, 1, h(12), "x"), ("a", 2, 2, h(10), "x"), ("a", 3, 3, h(9), "x"), ("a", 4, 4, h(11), "x"),
        ("b", 1, 5, h(8), ""), ("b", 2, 6, h(7), "x"), ("b", 3, 7, None, "x"), ("b", 4, 8, h(6), "x"),
        ("c", 1, 9, h(9), "x"), ("c", 2, 10, h(13), "x"),
    ])
    marks = spark.createDataFrame(
        [("metro_ny", "2024-04-09T00-00-00", "a", h(10)), ("metro_ny", "2024-04-09T00-00-00", "c", h(10)),
         ("metro_ny", "2024-04-09T00-00-00", "d", h(5))],
        "source string, run_id string, scope string, watermark timestamp")
    fold = I.time_state_fold(spark, {"time_marks": marks}, rows).collect()
    saved = {r.scope: r.watermark for r in fold if r.kind == "saved"}
    assert saved == {"a": h(12), "b": h(8), "c": h(9), "d": h(5)}
    used = spark.createDataFrame([(r.source, r.run_ts, r.scope, r.watermark) for r in fold if r.kind == "used"],
                                 "source string, run_ts timestamp, scope string, watermark timestamp")
    kept = L.distinct_links(L.require_description(L.take_until_watermark(rows, used)))
    assert sorted((r.scope, r.updated.hour) for r in kept.collect()) == [("a", 10), ("a", 12), ("b", 7)]


def test_run_without_emission_saves_nothing(spark):
    rows = _detail_rows(spark, [("c", 1, 9, h(9), "x"), ("c", 2, 10, h(13), "x")])
    marks = spark.createDataFrame([("metro_ny", "2024-04-09T00-00-00", "c", h(10))],
                                  "source string, run_id string, scope string, watermark timestamp")
    fold = I.time_state_fold(spark, {"time_marks": marks}, rows).collect()
    assert [r for r in fold if r.kind == "saved"] == []


def test_owner_seen_cut_and_url_state(spark):
    links = [(0, 0, "u1"), (0, 1, "u2"), (1, 0, "u3"), (1, 1, "u5"), (1, 2, "u6")]
    rows = spark.createDataFrame(
        [("owner_direct", T0, "sc", i + 1, p, pos, u, 100 + i, "desc") for i, (p, pos, u) in enumerate(links)],
        "source string, run_ts timestamp, scope string, seq int, page_no int, pos int, url string, capture_id bigint, desc string")
    marks = spark.createDataFrame([("owner_direct", "2024-04-09T00-00-00", 1, "u5"), ("owner_direct", "2024-04-09T00-00-00", 2, "u9")],
                                  "source string, run_id string, rank int, url string")
    fold = I.url_state_fold(spark, {"url_marks": marks}, rows).collect()
    assert [r.url for r in sorted((r for r in fold if r.kind == "saved"), key=lambda r: r.seq)] == ["u1", "u3", "u5", "u9"]
    cut = [r.seq for r in fold if r.kind == "cut"]
    assert cut == [4]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.booleans()), min_size=1, max_size=12))
def test_prefix_cut_equals_loop(spark, items):
    rows = [(g, i + 1, stop) for i, (g, stop) in enumerate(items)]
    df = spark.createDataFrame(rows, "g int, seq int, stop boolean")
    got = sorted((r.g, r.seq) for r in L.stops_before(df, F.col("stop"), keys=["g"]).collect())
    want, stopped = [], set()
    for g, seq, stop in rows:
        if g in stopped:
            continue
        if stop:
            stopped.add(g)
        else:
            want.append((g, seq))
    assert got == sorted(want)


def test_sweep_batch_and_cursor():
    keys = [(0, "a"), (0, "b"), (1, "c"), (1, "d"), (2, "e")]
    pdf = pd.DataFrame(
        [{"kind": "key", "run_id": None, "shard": s, "id": i, "link": f"{s}{i}"} for s, i in keys]
        + [{"kind": "cursor", "run_id": None, "shard": 1, "id": "c", "link": None},
           {"kind": "run", "run_id": "r1", "shard": None, "id": None, "link": None}]
    )
    out = SW.fold_sweeps(pdf, 3)
    batch = out[out["kind"] == "batch"].sort_values("seq")
    assert list(zip(batch["shard"], batch["id"])) == [(1, "d"), (2, "e"), (0, "a")]
    cur = out[out["kind"] == "cursor"].iloc[0]
    assert (cur["shard"], cur["id"]) == (0, "a")


def test_cyclic_head_matches_fold(spark):
    keys = spark.createDataFrame([(0, "a", "l"), (0, "b", "l"), (1, "c", "l"), (1, "d", "l"), (2, "e", "l")],
                                 "shard int, id string, link string")
    got = [(r.shard, r.id) for r in SW.cyclic_head(keys, (1, "c"), 3).orderBy("seq").collect()]
    assert got == [(1, "d"), (2, "e"), (0, "a")]


def test_purge_keeps_same_id_in_other_shard(spark):
    index = spark.createDataFrame([(0, "score", "a", 1.0), (0, "price", "a", 2.0), (1, "score", "a", 3.0)],
                                  "shard int, index_name string, id string, score double")
    keys = spark.createDataFrame([(0, "a")], "shard int, id string")
    assert [(r.shard, r.index_name) for r in SW.purge(index, keys).collect()] == [(1, "score")]


def test_retention_plan_threshold(spark):
    def day(d):
        return dt.datetime(2024, 3, 1) + dt.timedelta(days=d - 1)

    runs = spark.createDataFrame(
        [("s", f"r{d}", day(d), "committed", kb) for d, kb in [(5, 600), (10, 500), (11, 900), (30, 100)]],
        "source string, run_id string, run_ts timestamp, status string, size_kb bigint")
    plan = R.retention_plan_of(runs, 100_000).collect()
    assert [(p.first_run_id, p.last_run_id, p.total_kb) for p in plan] == [("r5", "r10", 1100)]
    assert R.retention_plan_of(runs, 110_000).count() == 0


def test_rollback_twice(spark):
    runs = spark.createDataFrame(
        [("s", "r1", dt.datetime(2024, 1, 1), "committed", 1), ("s", "r2", dt.datetime(2024, 1, 2), "committed", 1),
         ("s", "r3", dt.datetime(2024, 1, 3), "staged", 1)],
        "source string, run_id string, run_ts timestamp, status string, size_kb bigint")
    once = R.rolled_back_inventory(runs, "s")
    assert {r.run_id: r.status for r in once.collect()}["r3"] == "rolled_back"
    twice = {r.run_id: r.status for r in R.rolled_back_inventory(once, "s").collect()}
    assert twice == {"r1": "committed", "r2": "rolled_back", "r3": "rolled_back"}


def test_watermark_filter_mode_and_monotonic_state(spark):
    rows = _detail_rows(spark, [("c", 1, 9, h(9), "x"), ("c", 2, 10, h(13), "x")])
    state = spark.createDataFrame([("metro_ny", T0, "c", h(10))], "source string, run_ts timestamp, scope string, watermark timestamp")
    assert L.take_until_watermark(rows, state).count() == 0
    assert [r.seq for r in L.take_until_watermark(rows, state, mode="filter").collect()] == [2]
    marks = spark.createDataFrame([("metro_ny", "2024-04-09T00-00-00", "c", h(10))],
                                  "source string, run_id string, scope string, watermark timestamp")
    more = _detail_rows(spark, [("c", 1, 9, h(9), "x"), ("e", 1, 11, h(14), "x")])
    plain = {r.scope: r.watermark for r in I.time_state_fold(spark, {"time_marks": marks}, more).collect() if r.kind == "saved"}
    kept = {r.scope: r.watermark for r in I.time_state_fold(spark, {"time_marks": marks}, more, monotonic=True).collect()
            if r.kind == "saved"}
    assert plain["c"] == h(9) and kept["c"] == h(10)


def test_near_duplicates_link_chains_and_keep_unlike_texts_apart(spark):
    from tidemark.operators.dedupe import near_duplicate_groups

    words = [f"w{i}" for i in range(130)]
    # Each text of the chain shares most words with the next; its ends have nothing in common.
    chain = [(f"c{i:02}", " ".join(words[3 * i : 3 * i + 40])) for i in range(30)]
    unlike = [("x", " ".join(words[:9] + [f"x{i}" for i in range(30)])), ("empty", " ,. "), ("copy", "Two  words"), ("copy2", "two words!")]
    rows = near_duplicate_groups(spark.createDataFrame(chain + unlike, "node string, desc string")).collect()
    groups = {r.node: (r.group, r.group_size) for r in rows}
    assert groups == {n: ("c00", 30) for n, _ in chain} | {"copy": ("copy", 2), "copy2": ("copy", 2)}


def test_near_duplicates_among_listings_on_one_template(spark):
    from tidemark.operators.dedupe import near_duplicate_groups

    # Made-up listings: any two overlap by 58 percent, the two of a pair by 79.
    template = [f"t{i}" for i in range(60)]
    rows = [(f"{i:04}", " ".join(template + [f"p{i // 2}x{j}" for j in range(11)] + [f"o{i}x{j}" for j in range(9)])) for i in range(1200)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "node string, desc string")).collect()
    assert {x.node: (x.group, x.group_size) for x in found} == {f"{i:04}": (f"{i - i % 2:04}", 2) for i in range(1200)}


def test_components_of_a_long_chain_are_one(spark):
    from tidemark.operators.components import connected_components

    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(500, 501), (501, 501), (None, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(301)} | {500: 500, 501: 500}


def test_components_of_few_edges_are_not_dealt_over_many_tasks(spark):
    from tidemark.operators.components import connected_components

    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = connected_components(spark.createDataFrame([(1, 2), (2, 3), (7, 8)], "a long, b long"))
        assert found.rdd.getNumPartitions() == 1
        assert {tuple(r) for r in found.collect()} == {(1, 1), (2, 1), (3, 1), (7, 7), (8, 7)}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
