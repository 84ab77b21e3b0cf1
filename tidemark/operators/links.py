"""Index walks and ordered cuts: facets, result links, page sequences and watermark cuts.

Order is explicit (``page_no``, ``pos``, ``seq``), never row order.  A prefix
cut ("keep rows before the first stopping row") is computed without a
link-level window: the smallest stopping ``seq`` of each group is an aggregate
(partially combined before the shuffle, so one huge scope costs no more than
many small ones), and it is joined back through a small per-group table.
Cuts within one page work on the page's link array directly, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.urls import canonical_url

RUN = ["source", "run_ts"]
SCOPE = ["source", "run_ts", "scope"]
PAGE = ["source", "run_ts", "scope", "page_no"]


def expand_facets(seeds: DataFrame) -> DataFrame:
    """One scope per distinct 'nh' facet value of a seed (across its captures); no facet keeps the seed URL."""
    values = seeds.select(*RUN, F.col("request_url").alias("seed_url"), F.explode_outer("facets").alias("facet"))
    grouped = values.groupBy(*RUN, "seed_url").agg(F.collect_set("facet").alias("facets"))
    out = grouped.select(*RUN, "seed_url", F.explode_outer("facets").alias("facet"))
    scope = F.when(F.col("facet").isNull(), F.col("seed_url")).otherwise(
        canonical_url(F.col("seed_url"), "nh", F.col("facet"))
    )
    return out.withColumn("scope", scope)


def cut_nearby_arrays(index: DataFrame) -> DataFrame:
    """Per page, keep the links before the first whose pid equals the banner pid (NULL equals NULL)."""
    hits = F.transform("links", lambda link: link["pid"].eqNullSafe(F.col("ban_pid")))
    stop = F.array_position(hits, True)
    return index.withColumn("kept", F.when(stop == 0, F.col("links")).otherwise(F.slice("links", 1, stop - 1)))


def sequence_links(pages: DataFrame, stop_on_empty: bool) -> DataFrame:
    """Number each scope's links across walked pages.

    ``pages`` has one row per index page with ``kept`` (links after any cut)
    and ``next_url``.  Pages are walked in ``page_no`` order from the lowest
    captured page; the walk moves on only to the next page number, only if it
    was captured and the current page has a next link (and, with
    ``stop_on_empty``, still has rows).  ``seq`` counts walked links from 1.
    The window runs over page numbers and link counts only; the links stay with
    their pages, to which the offsets are joined.
    """
    pages = pages.select(*PAGE, "kept", "next_url").checkpoint()
    w = Window.partitionBy(*SCOPE).orderBy("page_no")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    counts = pages.select(*PAGE, F.size("kept").alias("_n"), F.col("next_url").isNull().alias("_last"))
    stop_after = F.col("_last") | (F.col("_n") == 0) if stop_on_empty else F.col("_last")
    broken = (F.col("page_no") != F.lag("page_no").over(w) + 1) | F.lag(stop_after).over(w)
    walked = counts.withColumn("_broken", F.coalesce(broken, F.lit(False)).cast("int")).select(
        *PAGE, F.max("_broken").over(upto).alias("_cut"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    rows = pages.join(walked.where("_cut = 0"), PAGE).select(*PAGE, "_offset", F.posexplode("kept").alias("i", "l"))
    return rows.select(
        *SCOPE, (F.col("_offset") + F.col("i") + 1).cast("int").alias("seq"), "page_no",
        F.col("l.pos").alias("pos"), F.col("l.pid").alias("pid"), F.col("l.url").alias("url"),
    )


def first_capture_per_request(details: DataFrame) -> DataFrame:
    """The lowest ``capture_id`` per (source, run_ts, request_url) among detail rows."""
    w = Window.partitionBy("source", "run_ts", "request_url").orderBy("capture_id")
    return details.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def attach_pages(links: DataFrame, details: DataFrame) -> DataFrame:
    """Left join of sequenced links to the lowest-id usable detail capture requested at that url.

    A link with no such capture keeps a NULL ``capture_id`` (and NULL fields).
    """
    d = first_capture_per_request(details).drop("scope", "page_no", "kind", "url")
    d = d.withColumnRenamed("request_url", "url")
    return links.join(d, ["source", "run_ts", "url"], "left")


def stops_before(rows: DataFrame, stop, keys=SCOPE) -> DataFrame:
    """Rows of each group whose ``seq`` precedes the group's first row matching ``stop``."""
    first_stop = rows.where(stop).groupBy(*keys).agg(F.min("seq").alias("_stop"))
    joined = rows.join(first_stop, list(keys), "left")
    return joined.where(F.col("_stop").isNull() | (F.col("seq") < F.col("_stop"))).drop("_stop")


def watermark_stop(watermark_col: str = "watermark"):
    """A detail row ends its scope's scan: no capture, no dates, or updated strictly before the saved time."""
    wm = F.col(watermark_col)
    return (
        F.col("capture_id").isNull()
        | F.col("updated").isNull()
        | (wm.isNotNull() & (F.col("updated") < wm))
    )


def take_until_watermark(rows: DataFrame, state: DataFrame, mode: str = "prefix") -> DataFrame:
    """Per scope and run, the rows before the first dateless, missing or too-old detail.

    ``state`` holds (source, run_ts, scope, watermark); a missing scope or a
    NULL watermark means no saved time.  Equal times pass (at-least-once).
    With ``mode="filter"`` every row that is not itself stopping is kept, for
    inputs whose order says nothing about time.
    """
    with_wm = rows.join(state.select(*SCOPE, "watermark"), SCOPE, "left")
    if mode == "filter":
        return with_wm.where(~watermark_stop())
    return stops_before(with_wm, watermark_stop())


def head_timestamp(rows: DataFrame) -> DataFrame:
    """Per scope and run, ``updated`` of the lowest-seq detail row (NULL when it has no capture or dates)."""
    first = rows.groupBy(*SCOPE).agg(F.min(F.struct("seq", "updated")).alias("_f"))
    return first.select(*SCOPE, F.col("_f.updated").alias("head"))


def require_description(rows: DataFrame) -> DataFrame:
    """Drop rows whose description is empty or NULL; whitespace passes."""
    return rows.where(F.length("desc") > 0)


def distinct_links(rows: DataFrame, link_col: str = "link") -> DataFrame:
    """One row per canonical link per source and run: the one with the least (scope, seq)."""
    canon = rows.withColumn("canonical_url", canonical_url(F.col(link_col)))
    w = Window.partitionBy("source", "run_ts", "canonical_url").orderBy("scope", "seq")
    return canon.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def take_until_seen(rows: DataFrame, seen: DataFrame) -> DataFrame:
    """Owner links of each run before the first whose url is in the run's saved list.

    ``seen`` holds (source, run_ts, url) of each run's saved list.
    """
    hit = rows.join(seen.select("source", "run_ts", "url").distinct().withColumn("_seen", F.lit(True)),
                    ["source", "run_ts", "url"], "left")
    return stops_before(hit, F.col("_seen").isNotNull(), keys=RUN).drop("_seen")


def page_heads(kept: DataFrame) -> DataFrame:
    """Per run and index page, the kept link with the lowest pos."""
    first = kept.groupBy("source", "run_ts", "page_no").agg(F.min(F.struct("pos", "url")).alias("_f"))
    return first.select("source", "run_ts", "page_no", F.col("_f.url").alias("url"))
