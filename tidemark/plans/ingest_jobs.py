"""Incremental ingest of the classified and owner layouts, run by run, with saved state.

Each run depends on the state that the run before it saved, and a run saves state only when it
emitted a listing.  Spark first reduces every run to what decides the outcome under any saved state:

* classified: each scope's head time, and ``threshold``, the oldest update among the details up to the
  first one with a description.  Under a saved time ``w`` the scope emits a listing exactly when ``w`` is
  unset or ``w <= threshold`` (rows equal to ``w`` pass).
* owner: the first ``seq`` at which each candidate URL occurs, the first links of its first pages, and
  the first ``seq`` whose detail has a description.

For the classified layout, all runs are first taken to emit something, which gives each visit the time
saved before it by a window over the visits of one scope.  That tells which runs emit nothing, and the
step is repeated without them until nothing changes.  The owner's saved list has ten URLs, so its
replay sees at most ten pages of each run.  The resulting state is joined back and the actual cut is
applied to the link rows in Spark.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.times import run_id
from tidemark.operators import links as L
from tidemark.plans import page_jobs as P
from tidemark.session import new_job_dir
from tidemark.sources import feed as FS
from tidemark.sources.tables import CLASSIFIED_SOURCES, OWNER_SOURCES, read_table

LISTING_FIELDS = ["id", "link", "title", "desc", "price", "lat", "lon", "posted", "updated", "attrs", "image_urls"]


# ------------------------------------------------------------------ classified


def classified_rows(spark: SparkSession, root: str) -> DataFrame:
    """Sequenced links joined to their detail fields, one row per (run, scope, seq).

    Every scope that a run captured counts: one for each facet of a search, or the search itself if it
    has no facets and so no seed page.
    The rows are checkpointed: every later step (summaries, fold, cut) reads
    them, and page parsing is the expensive part of the lineage.
    """
    return P.classified_attached(spark, root).checkpoint()


def scope_summaries(rows: DataFrame) -> DataFrame:
    """Per (source, run_ts, scope): head time and the emission threshold."""
    bad = F.col("capture_id").isNull() | F.col("updated").isNull()
    has_desc = F.length("desc") > 0
    firsts = rows.groupBy(*L.SCOPE).agg(
        F.min(F.struct("seq", "updated")).alias("_h"),
        F.min(F.when(bad, F.col("seq"))).alias("_bad"),
        F.min(F.when(~bad & has_desc, F.col("seq"))).alias("_desc"),
    )
    firsts = firsts.select(
        *L.SCOPE, F.col("_h.updated").alias("head"),
        F.when(F.col("_bad").isNull() | (F.col("_desc") < F.col("_bad")), F.col("_desc")).alias("_upto"),
    )
    upto = rows.join(firsts.where(F.col("_upto").isNotNull()).select(*L.SCOPE, "_upto"), L.SCOPE)
    thresholds = upto.where(F.col("seq") <= F.col("_upto")).groupBy(*L.SCOPE).agg(F.min("updated").alias("threshold"))
    return firsts.drop("_upto").join(thresholds, L.SCOPE, "left")


def time_state_fold(spark: SparkSession, root: str, rows: DataFrame, monotonic: bool = False) -> DataFrame:
    """Per-run 'used' and 'saved' time-state rows of the classified ingest.

    'used' rows are the saved time that each visited scope was cut with, 'saved' rows the full state
    that a run with listings writes.  A run starts from the newest version saved before it, in the state
    table or by an earlier run.  The saved time is the first detail's, so it can move backwards;
    ``monotonic`` keeps the later of the old and new times instead.
    """
    visits = scope_summaries(rows).withColumn("run_id", run_id(F.col("run_ts")))
    marks = read_table(spark, root, "time_marks").where(F.col("source").isin(*CLASSIFIED_SOURCES))
    marks = marks.select("source", F.col("run_id").alias("version"), "scope", F.col("watermark").alias("mark"))
    runs = visits.select("source", "run_id", "run_ts").distinct()
    versions = marks.select(F.col("source").alias("_source"), "version").distinct()
    before = runs.join(versions, (F.col("source") == F.col("_source")) & (F.col("version") < F.col("run_id")), "left")
    runs = before.groupBy("source", "run_id", "run_ts").agg(F.max("version").alias("version")).checkpoint()
    visits = visits.join(runs.drop("run_ts"), ["source", "run_id"]).join(marks, ["source", "version", "scope"], "left").checkpoint()

    scope = Window.partitionBy("source", "version", "scope").orderBy("run_id")

    def saved_time(upto: int) -> Column:
        """The scope's time after its visits so far: up to the one before (-1) or this one (0)."""
        window = scope.rowsBetween(Window.unboundedPreceding, upto)
        head = F.when(F.col("emits"), F.col("head"))
        return F.greatest(F.max(head).over(window), "mark") if monotonic else F.coalesce(F.last(head, ignorenulls=True).over(window), "mark")

    # A run's outcome depends on earlier runs only, so each pass settles at least one run more.
    emitting = runs.select("source", "run_id", F.lit(True).alias("emits"))
    while True:
        used = visits.join(emitting, ["source", "run_id"]).withColumn("watermark", saved_time(-1))
        emits = F.col("threshold").isNotNull() & (F.col("watermark").isNull() | (F.col("watermark") <= F.col("threshold")))
        found = used.groupBy("source", "run_id").agg(F.max(emits).alias("emits")).checkpoint()
        if found.exceptAll(emitting).isEmpty():
            break
        emitting = found

    # A scope's time holds from the run that saved it until the next one that visits the scope.
    visited = visits.join(emitting.where("emits"), ["source", "run_id"])
    times = visited.select("source", "version", "scope", F.col("run_id").alias("since"), saved_time(0).alias("watermark"))
    times = times.unionByName(marks.select("source", "version", "scope", F.col("version").alias("since"), F.col("mark").alias("watermark")))
    times = times.withColumn("until", F.lead("since").over(Window.partitionBy("source", "version", "scope").orderBy("since")))
    savers = runs.join(emitting.where("emits"), ["source", "run_id"]).select(
        "run_id", "run_ts", F.col("source").alias("_source"), F.col("version").alias("_version"))
    holds = ((F.col("source") == F.col("_source")) & F.col("version").eqNullSafe(F.col("_version"))
             & (F.col("since") <= F.col("run_id")) & (F.col("until").isNull() | (F.col("run_id") < F.col("until"))))
    columns = ["source", "run_ts", "run_id", "scope", "watermark"]
    return used.select(*columns, F.lit("used").alias("kind")).unionByName(
        times.join(savers, holds).select(*columns, F.lit("saved").alias("kind")))


def classified_ingest(spark: SparkSession, root: str, rows: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Emitted classified listing rows and the time-state versions they save."""
    rows = classified_rows(spark, root) if rows is None else rows
    fold = time_state_fold(spark, root, rows)
    used = fold.where(F.col("kind") == "used").select("source", "run_ts", "scope", "watermark")
    kept = L.take_until_watermark(rows, used)
    emitted = L.distinct_links(L.require_description(kept))
    emitted = emitted.withColumn("run_id", run_id(F.col("run_ts")))
    saved = fold.where(F.col("kind") == "saved").select("source", "run_id", "scope", "watermark")
    return emitted, saved


def ingest_classified_run(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Whole classified ingest: write each run's listings, time state and inventory row; return the written rows."""
    emitted, saved = classified_ingest(spark, root)
    out_root = out_root or new_job_dir(spark, "classified_ingest")
    coords = F.when(F.col("lat").isNotNull() | F.col("lon").isNotNull(), F.struct("lat", "lon")).alias("coords")
    out = emitted.select("source", "run_id", "scope", "seq", *LISTING_FIELDS, coords)
    counts = FS.write_feed(out, out_root)
    FS.write_state(saved, out_root, "time")
    times = read_table(spark, root, "captures").select("source", "run_ts").distinct().withColumn("run_id", run_id(F.col("run_ts")))
    FS.record_runs(counts.join(times, ["source", "run_id"]).select(
        "source", "run_id", "run_ts", F.lit("committed").alias("status"), F.lit(None).cast("bigint").alias("size_kb")), out_root)
    return FS.read_written_feed(spark, out_root, out.drop("coords").schema)


def advance_time_state(spark: SparkSession, root: str) -> DataFrame:
    """Per gated classified run: the newest saved state before it, updated with the run's head times."""
    rows = classified_rows(spark, root)
    emitted, _ = classified_ingest(spark, root, rows)
    gated = emitted.select("source", "run_ts").distinct()
    heads = L.head_timestamp(rows).join(gated, ["source", "run_ts"], "left_semi")
    old = P.marks_before(gated, read_table(spark, root, "time_marks")).select("source", "run_ts", "scope", F.col("watermark").alias("old"))
    both = heads.join(old, ["source", "run_ts", "scope"], "full_outer")
    return both.select(
        "source", run_id(F.col("run_ts")).alias("run_id"), "scope",
        F.coalesce(F.col("head"), F.col("old")).alias("watermark"),
    )


def replay_state_history(spark: SparkSession, root: str) -> DataFrame:
    """Every time-state version the classified runs save, replayed from the newest saved state."""
    return classified_ingest(spark, root)[1]


# ------------------------------------------------------------------ owner

URL_FOLD_SCHEMA = "source string, run_id string, kind string, seq int, page_no int, url string"


SAVED_URLS = 10


def _fold_url_state(pdf: pd.DataFrame) -> pd.DataFrame:
    """Replay the saved owner URL list over one source's runs in time order.

    Rows: 'mark' (a saved list entry: run_id, seq = rank, url), 'first' (first
    seq of a candidate url in a run), 'page' (first link of a walked page),
    'emit' (first seq whose detail has a description).  Emits 'cut' rows (the
    seq at which each run stops; NULL for none) and 'saved' rows (rank, url).
    """
    source = pdf["source"].iloc[0]
    versions: dict[str, list] = {}
    for r in pdf[pdf["kind"] == "mark"].sort_values(["run_id", "seq"]).itertuples():
        versions.setdefault(r.run_id, []).append(r.url)
    runs = pdf[pdf["kind"] != "mark"]
    out = []
    for rid in sorted(runs["run_id"].unique()):
        g = runs[runs["run_id"] == rid]
        older = [v for v in versions if v < rid]
        saved = versions[max(older)] if older else []
        first = {r.url: r.seq for r in g[g["kind"] == "first"].itertuples()}
        hits = [first[u] for u in set(saved) if u in first]
        cut = min(hits) if hits else None
        out.append((source, rid, "cut", cut, None, None))
        emit = g[g["kind"] == "emit"]["seq"]
        emitted = len(emit) > 0 and (cut is None or int(emit.min()) < cut)
        if emitted:
            pages = g[g["kind"] == "page"].sort_values("page_no")
            heads = [r.url for r in pages.itertuples() if cut is None or r.seq < cut]
            new = (heads + saved)[:SAVED_URLS]
            versions[rid] = new
            out += [(source, rid, "saved", i + 1, None, u) for i, u in enumerate(new)]
    return pd.DataFrame(out, columns=["source", "run_id", "kind", "seq", "page_no", "url"])


def owner_rows(spark: SparkSession, root: str) -> DataFrame:
    """Sequenced owner links joined to their detail fields (checkpointed, as for the classified rows)."""
    return L.attach_pages(P.owner_sequence(spark, root), P.owner_detail_rows(spark, root)).checkpoint()


def url_state_fold(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    links = rows.withColumn("run_id", run_id(F.col("run_ts")))
    marks = read_table(spark, root, "url_marks").where(F.col("source").isin(*OWNER_SOURCES))
    # Later pages cannot enter a list of ten, so the replay's input is bounded by the number of runs.
    order = Window.partitionBy("source", "run_id").orderBy("page_no")
    pages = links.groupBy("source", "run_id", "page_no").agg(F.min(F.struct("seq", "url")).alias("f"))
    pages = pages.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= SAVED_URLS).select(
        "source", "run_id", F.lit("page").alias("kind"), F.col("f.seq").alias("seq"), "page_no", F.col("f.url").alias("url")
    )
    candidates = pages.select("source", "url").unionByName(marks.select("source", "url")).distinct()
    first = links.join(candidates, ["source", "url"], "left_semi").groupBy("source", "run_id", "url").agg(
        F.min("seq").alias("seq")
    ).select("source", "run_id", F.lit("first").alias("kind"), "seq", F.lit(None).cast("int").alias("page_no"), "url")
    emit = links.where(F.length("desc") > 0).groupBy("source", "run_id").agg(F.min("seq").alias("seq")).select(
        "source", "run_id", F.lit("emit").alias("kind"), "seq", F.lit(None).cast("int").alias("page_no"),
        F.lit(None).cast("string").alias("url"),
    )
    mark_rows = marks.select("source", "run_id", F.lit("mark").alias("kind"), F.col("rank").alias("seq"),
                             F.lit(None).cast("int").alias("page_no"), "url")
    return pages.unionByName(first).unionByName(emit).unionByName(mark_rows).groupBy("source").applyInPandas(
        _fold_url_state, URL_FOLD_SCHEMA
    )


def owner_ingest(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    rows = owner_rows(spark, root)
    fold = url_state_fold(spark, root, rows)
    cuts = fold.where(F.col("kind") == "cut").select("source", "run_id", F.col("seq").alias("_cut"))
    r = rows.withColumn("run_id", run_id(F.col("run_ts"))).join(cuts, ["source", "run_id"])
    kept = r.where(F.col("_cut").isNull() | (F.col("seq") < F.col("_cut"))).drop("_cut")
    emitted = L.require_description(kept.where(F.col("capture_id").isNotNull()))
    saved = fold.where(F.col("kind") == "saved").select("source", "run_id", F.col("seq").alias("rank"), "url")
    return emitted, saved


def ingest_owner_run(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Whole owner ingest: write each run's listings and saved URL list; return the emitted rows."""
    emitted, saved = owner_ingest(spark, root)
    out_root = out_root or new_job_dir(spark, "owner_ingest")
    out = emitted.select("source", "run_id", "seq", "id", "link", "title", "desc", "listedby")
    FS.write_feed(out, out_root)
    FS.write_state(saved, out_root, "url")
    return FS.read_written_feed(spark, out_root, out.schema)


def advance_url_state(spark: SparkSession, root: str) -> DataFrame:
    """Saved owner URL lists: each emitting run's page heads, then the newest list saved before it, first ten."""
    emitted = owner_ingest(spark, root)[0]
    runs = emitted.select("source", "run_ts").distinct()
    heads = P.page_heads(spark, root).join(runs, ["source", "run_ts"], "left_semi")
    old = P.marks_before(runs, read_table(spark, root, "url_marks"))
    both = heads.select("source", "run_ts", F.lit(0).alias("part"), F.col("page_no").alias("at"), "url").unionByName(
        old.select("source", "run_ts", F.lit(1).alias("part"), F.col("rank").alias("at"), "url"))
    order = Window.partitionBy("source", "run_ts").orderBy("part", "at")
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= SAVED_URLS).select(
        "source", run_id(F.col("run_ts")).alias("run_id"), "rank", "url")
