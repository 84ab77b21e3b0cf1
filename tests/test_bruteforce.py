"""Spark extraction and page walks against a plain Python pass over the same captures."""

import duckdb

from tidemark.functions import html as H
from tidemark.plans import page_jobs

CLASSIFIED = ("metro_ny", "boroughs", "bayarea", "queens", "autos")


def captures(root, kind):
    sql = f"""SELECT DISTINCT capture_id, source, run_ts, scope, page_no, request_url, url, html
              FROM read_parquet('{root}/captures.parquet')
              WHERE kind = '{kind}' AND status BETWEEN 200 AND 299 AND html IS NOT NULL"""
    return duckdb.connect().execute(sql).fetchall()


def test_extract_classified_matches_python(spark, sf001):
    want = {}
    for cid, source, _, _, _, req, url, html in captures(sf001, "detail"):
        if source in CLASSIFIED:
            f = H.classified_detail(html)
            want[cid] = (f["desc"], f["price"], tuple(f["attrs"]), tuple(f["image_urls"]), url or req)
    got = {r.capture_id: (r.desc, r.price, tuple(r.attrs), tuple(r.image_urls), r.link)
           for r in page_jobs.extract_classified(spark, sf001).collect()}
    assert got == want


def test_sequence_links_matches_loop(spark, sf001):
    pages = {}
    for cid, source, run_ts, scope, page_no, req, url, html in captures(sf001, "index"):
        if source not in CLASSIFIED:
            continue
        f = H.classified_index(html, url or req)
        kept = []
        for link in f["links"]:
            if link["pid"] == f["ban_pid"]:
                break
            kept.append(link["url"])
        nxt = f["next_url"] if f["next_href"] else None
        pages[(source, run_ts, scope, page_no)] = (kept, nxt)
    want = set()
    scopes = {}
    for (source, run_ts, scope, page_no), v in pages.items():
        scopes.setdefault((source, run_ts, scope), {})[page_no] = v
    for key, by_page in scopes.items():
        page, seq = min(by_page), 0
        while page in by_page:
            kept, nxt = by_page[page]
            for url in kept:
                seq += 1
                want.add((*key[:1], key[2], seq, url))
            if nxt is None or not kept:
                break
            page += 1
    got = {(r.source, r.scope, r.seq, r.url)
           for r in page_jobs.sequence_links(spark, sf001).where("source != 'owner_direct'").collect()}
    assert got == want


def test_classified_ingest_matches_replay(spark, sf001):
    from pyspark.sql import functions as F

    from tidemark.plans import ingest_jobs

    rows = ingest_jobs.classified_rows(spark, sf001).select(
        "source", F.date_format("run_ts", "yyyy-MM-dd'T'HH-mm-ss").alias("run_id"), "scope", "seq", "link",
        "capture_id", "updated", "desc").collect()
    marks = duckdb.connect().execute(
        f"SELECT source, run_id, scope, watermark AT TIME ZONE 'UTC' FROM read_parquet('{sf001}/time_marks.parquet')").fetchall()
    versions = {}
    for source, rid, scope, wm in marks:
        versions.setdefault(source, {}).setdefault(rid, {})[scope] = wm
    runs = {}
    for r in rows:
        runs.setdefault((r.source, r.run_id), {}).setdefault(r.scope, []).append(r)
    emitted, saved = set(), set()
    for (source, rid) in sorted(runs, key=lambda k: k[1]):
        mine = versions.setdefault(source, {})
        older = [v for v in mine if v < rid]
        state = dict(mine[max(older)]) if older else {}
        out = []
        for scope, items in runs[(source, rid)].items():
            wm = state.get(scope)
            for r in sorted(items, key=lambda r: r.seq):
                if r.capture_id is None or r.updated is None or (wm is not None and r.updated < wm):
                    break
                if r.desc:
                    out.append((source, rid, r.link))
        if out:
            emitted.update(out)
            for scope, items in runs[(source, rid)].items():
                head = min(items, key=lambda r: r.seq).updated
                if head is not None:
                    state[scope] = head
                else:
                    state.setdefault(scope, None)
            mine[rid] = state
            saved.update((source, rid, s, w) for s, w in state.items())
    assert {source for source, _, _ in emitted} == set(CLASSIFIED)
    got_rows, got_state = ingest_jobs.classified_ingest(spark, sf001)
    assert {(r.source, r.run_id, r.link) for r in got_rows.collect()} == emitted
    assert {(r.source, r.run_id, r.scope, r.watermark) for r in got_state.collect()} == saved


def test_owner_ingest_matches_replay(spark, sf001):
    from pyspark.sql import functions as F

    from tidemark.plans import ingest_jobs

    rows = ingest_jobs.owner_rows(spark, sf001).select(
        "source", F.date_format("run_ts", "yyyy-MM-dd'T'HH-mm-ss").alias("run_id"), "seq", "page_no", "pos", "url",
        "capture_id", "desc").collect()
    marks = duckdb.connect().execute(
        f"SELECT source, run_id, rank, url FROM read_parquet('{sf001}/url_marks.parquet') ORDER BY rank").fetchall()
    versions = {}
    for source, rid, _, url in marks:
        versions.setdefault(source, {}).setdefault(rid, []).append(url)
    runs = {}
    for r in rows:
        runs.setdefault((r.source, r.run_id), []).append(r)
    emitted, saved = set(), set()
    for source, rid in sorted(runs, key=lambda k: k[1]):
        mine = versions.setdefault(source, {})
        older = [v for v in mine if v < rid]
        seen = mine[max(older)] if older else []
        kept = []
        for r in sorted(runs[(source, rid)], key=lambda r: r.seq):
            if r.url in seen:
                break
            kept.append(r)
        out = [(source, rid, r.seq) for r in kept if r.capture_id is not None and r.desc]
        if out:
            emitted.update(out)
            heads = {}
            for r in kept:
                if r.page_no not in heads or r.pos < heads[r.page_no][0]:
                    heads[r.page_no] = (r.pos, r.url)
            new = [heads[p][1] for p in sorted(heads)] + list(seen)
            mine[rid] = new[:10]
            saved.update((source, rid, i + 1, u) for i, u in enumerate(new[:10]))
    got_rows, got_state = ingest_jobs.owner_ingest(spark, sf001)
    assert {(r.source, r.run_id, r.seq) for r in got_rows.collect()} == emitted
    assert {(r.source, r.run_id, r.rank, r.url) for r in got_state.collect()} == saved


def test_dead_sweep_matches_replay(spark, sf001):
    from tidemark.functions import html as HT
    from tidemark.plans import sweep_jobs

    con = duckdb.connect()
    keys = sorted(con.execute(f"""
        SELECT i.shard, i.id, r.link FROM read_parquet('{sf001}/catalog_index.parquet') i
        JOIN read_parquet('{sf001}/catalog_records.parquet') r ON r.shard = i.shard AND r.id = i.id
        WHERE i.index_name = 'score'""").fetchall())
    cursor = con.execute(f"SELECT shard, id FROM read_parquet('{sf001}/sweep_marks.parquet') ORDER BY run_id DESC LIMIT 1").fetchone()
    pages = con.execute(f"""SELECT DISTINCT strftime(run_ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H-%M-%S'), request_url, status, html
                            FROM read_parquet('{sf001}/captures.parquet') WHERE kind = 'sweep'""").fetchall()
    runs = sorted({p[0] for p in pages})
    dead = {(rid, url) for rid, url, status, html in pages if 200 <= status <= 299 and html is not None and HT.dead_page(html)}
    cur = (cursor[0], cursor[1]) if cursor and cursor[0] is not None else None
    purged, want = set(), set()
    for rid in runs:
        live = [k for k in keys if (k[0], k[1]) not in purged]
        after = [k for k in live if cur is None or (k[0], k[1]) > cur]
        before = [k for k in live if cur is not None and (k[0], k[1]) <= cur]
        batch = (after + before)[:100]
        cur = (batch[-1][0], batch[-1][1]) if len(batch) == 100 else None
        for shard, key, link in batch:
            if (rid, link) in dead:
                purged.add((shard, key))
                want.add((rid, shard, key, link))
    got = {(r.run_id, r.shard, r.id, r.link) for r in sweep_jobs.dead_listing_sweep(spark, sf001).collect()}
    assert got == want
