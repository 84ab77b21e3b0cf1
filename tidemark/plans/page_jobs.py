"""Page-level jobs: loading captures, extracting links and listings, and the ordered cuts over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import price_amount
from tidemark.functions.times import page_time, run_id
from tidemark.functions.urls import canonical_url, domain_allowed
from tidemark.operators import extract as X
from tidemark.operators import links as L
from tidemark.sources.tables import (
    CLASSIFIED_SOURCES, NEWSLETTER_SOURCES, OWNER_SOURCES, load_captures as _load, outcome, read_table,
    usable_captures,
)

# Housing categories kept from the newsletter.
HOUSING_CATEGORIES = ("apt_sublet", "apt_rent", "lease_takeover", "room_rent", "room_sublet")
# Domains whose links the crawl follows: the classified sites and the owner site.
CRAWLED_DOMAINS = ("classifieds.example", "rentals.example")


# ------------------------------------------------------------------ building blocks

def seed_scopes(spark: SparkSession, root: str) -> DataFrame:
    seeds = X.seed_pages(usable_captures(spark, root, ["seed"], CLASSIFIED_SOURCES))
    return L.expand_facets(seeds)


def classified_index(spark: SparkSession, root: str) -> DataFrame:
    """Classified index pages with the nearby cut applied to their result rows (``kept``)."""
    pages = X.index_pages(usable_captures(spark, root, ["index"], CLASSIFIED_SOURCES), "classified")
    return L.cut_nearby_arrays(pages)


def owner_index(spark: SparkSession, root: str) -> DataFrame:
    pages = X.index_pages(usable_captures(spark, root, ["index"], OWNER_SOURCES), "owner")
    return pages.withColumn("kept", F.col("links"))


def classified_detail_rows(spark: SparkSession, root: str, copies: bool = False) -> DataFrame:
    return X.classified_details(usable_captures(spark, root, ["detail"], CLASSIFIED_SOURCES), copies)


def owner_detail_rows(spark: SparkSession, root: str) -> DataFrame:
    return X.owner_details(usable_captures(spark, root, ["detail"], OWNER_SOURCES))


def newsletter_rows(spark: SparkSession, root: str) -> DataFrame:
    return X.newsletter_entries(usable_captures(spark, root, ["newsletter"], NEWSLETTER_SOURCES))


def classified_sequence(spark: SparkSession, root: str) -> DataFrame:
    return L.sequence_links(classified_index(spark, root), stop_on_empty=True)


def owner_sequence(spark: SparkSession, root: str) -> DataFrame:
    return L.sequence_links(owner_index(spark, root), stop_on_empty=False)


def classified_attached(spark: SparkSession, root: str) -> DataFrame:
    """Sequenced classified links joined to their detail pages' fields."""
    return L.attach_pages(classified_sequence(spark, root), classified_detail_rows(spark, root, copies=True))


def marks_before(runs: DataFrame, marks: DataFrame) -> DataFrame:
    """For each run (source, run_ts): the rows of the newest saved version whose run id sorts before the run's."""
    r = runs.select("source", "run_ts").distinct().withColumn("_rid", run_id(F.col("run_ts")))
    versions = marks.select("source", F.col("run_id").alias("version")).distinct()
    pick = (
        r.join(versions, (r["source"] == versions["source"]) & (versions["version"] < r["_rid"]))
        .groupBy(r["source"], r["run_ts"])
        .agg(F.max("version").alias("version"))
    )
    return pick.join(marks.withColumnRenamed("run_id", "version"), ["source", "version"]).drop("version")


# ------------------------------------------------------------------ captures

def load_captures(spark: SparkSession, root: str) -> DataFrame:
    """Captures with their declared schema, one row per capture, labelled usable, blocked or failed."""
    return _load(spark, root)


def classify_responses(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every capture (only narrow columns are shuffled to drop repeated deliveries)."""
    c = read_table(spark, root, "captures")
    return c.select("capture_id", "source", "kind", "status", outcome(F.col("status"), F.col("html")).alias("outcome")) \
        .dropDuplicates(["capture_id"])


def capture_health_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Per source, run, kind and outcome: number of distinct captures."""
    c = read_table(spark, root, "captures")
    rows = c.select("capture_id", "source", "run_ts", "kind", outcome(F.col("status"), F.col("html")).alias("outcome"))
    rows = rows.dropDuplicates(["capture_id"]).withColumn("run_id", run_id(F.col("run_ts")))
    return rows.groupBy("source", "run_id", "kind", "outcome").agg(F.count(F.lit(1)).alias("n"))


def late_capture_report(spark: SparkSession, root: str) -> DataFrame:
    """Captures that arrived after a later run of the same source had started."""
    c = read_table(spark, root, "captures").select("capture_id", "source", "run_ts", "arrived_at").dropDuplicates(["capture_id"])
    runs = read_table(spark, root, "run_log").select("source", F.col("run_ts").alias("later_ts")).distinct()
    cond = (c["source"] == runs["source"]) & (runs["later_ts"] > c["run_ts"]) & (runs["later_ts"] <= c["arrived_at"])
    late = c.join(runs, cond).groupBy("capture_id", c["source"], "run_ts", "arrived_at").agg(
        F.count(F.lit(1)).alias("later_runs")
    )
    delay = F.unix_seconds(F.col("arrived_at")) - F.unix_seconds(F.col("run_ts"))
    return late.select("capture_id", "source", "run_ts", "arrived_at", "later_runs", delay.alias("delay_s"))


def canonical_scope_urls(spark: SparkSession, root: str) -> DataFrame:
    """Canonical form of every distinct scope and request URL."""
    c = read_table(spark, root, "captures")
    urls = c.select(F.col("scope").alias("url")).union(c.select(F.col("request_url").alias("url")))
    urls = urls.where(F.col("url").isNotNull()).distinct()
    return urls.withColumn("canonical", canonical_url(F.col("url")))


# ------------------------------------------------------------------ extraction

def expand_facets(spark: SparkSession, root: str) -> DataFrame:
    """One scope per distinct neighbourhood facet of each seed page."""
    return seed_scopes(spark, root).select("source", "run_ts", "seed_url", "facet", "scope")


def extract_result_links(spark: SparkSession, root: str) -> DataFrame:
    """Result rows of classified index pages with pos, pid, banner pid and resolved link."""
    pages = classified_index(spark, root)
    rows = pages.select(*L.PAGE, "ban_pid", F.explode("links").alias("l"))
    return rows.select(*L.PAGE, F.col("l.pos").alias("pos"), F.col("l.pid").alias("pid"), "ban_pid",
                       F.col("l.url").alias("url"))


def extract_card_links(spark: SparkSession, root: str) -> DataFrame:
    """Owner index pages: every listing link under highlighted listing headers, in order."""
    rows = owner_index(spark, root).select(*L.PAGE, F.explode("links").alias("l"))
    return rows.select(*L.PAGE, F.col("l.pos").alias("pos"), F.col("l.url").alias("url"))


def extract_next_page(spark: SparkSession, root: str) -> DataFrame:
    """Resolved next-page link of every index page; NULL on the last page."""
    pages = classified_index(spark, root).unionByName(owner_index(spark, root))
    return pages.select(*L.PAGE, F.coalesce("url", "request_url").alias("url"), "next_url")


def resolve_listing_urls(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct (page url, href) of index-page anchors with its absolute form."""
    cls = X.anchor_pairs(usable_captures(spark, root, ["index"], CLASSIFIED_SOURCES), "classified")
    own = X.anchor_pairs(usable_captures(spark, root, ["index"], OWNER_SOURCES), "owner")
    return cls.unionByName(own).dropDuplicates(["base", "href"])


def extract_classified(spark: SparkSession, root: str) -> DataFrame:
    """One listing record per classified detail page."""
    d = classified_detail_rows(spark, root)
    return d.select("capture_id", "id", "link", "title", "desc", "price", "lat", "lon", "posted", "updated",
                    "attrs", "image_urls")


def extract_owner_listing(spark: SparkSession, root: str) -> DataFrame:
    """One listing record per owner-layout detail page."""
    return owner_detail_rows(spark, root).select("capture_id", "id", "link", "title", "desc", "listedby")


def explode_newsletter(spark: SparkSession, root: str) -> DataFrame:
    """One row per entry of each newsletter page's embedded listing array."""
    return newsletter_rows(spark, root).select(
        "capture_id", "page_url", "pos", "id", "slug", "headline", "name", "description", "about_you",
        "subcategory_key", "geo_neighborhood", "geo_city", "price", "start_date", "end_date", "email_date",
    )


def filter_categories(spark: SparkSession, root: str) -> DataFrame:
    """Newsletter entries in the five housing categories."""
    e = newsletter_rows(spark, root)
    return e.where(F.col("subcategory_key").isin(*HOUSING_CATEGORIES)).select("capture_id", "pos", "subcategory_key")


def detect_dead_pages(spark: SparkSession, root: str, dead_statuses: tuple[int, ...] = ()) -> DataFrame:
    """Usable sweep pages showing a removed posting or a 404 error paragraph.

    A failed fetch is not dead by default; ``dead_statuses`` (for example 404
    and 410) also counts captures with those HTTP statuses as dead.
    """
    s = X.sweep_pages(usable_captures(spark, root, ["sweep"]))
    pages = s.where("dead").select("capture_id", "run_ts", "request_url", "url")
    if dead_statuses:
        gone = read_table(spark, root, "captures").where(
            (F.col("kind") == "sweep") & F.col("status").isin(*dead_statuses)
        ).select("capture_id", "run_ts", "request_url", "url")
        pages = pages.unionByName(gone).dropDuplicates(["capture_id"])
    return pages


def parse_listing_times(spark: SparkSession, root: str) -> DataFrame:
    """UTC instants of the distinct date-time texts on classified detail pages."""
    texts = X.time_texts(usable_captures(spark, root, ["detail"], CLASSIFIED_SOURCES)).distinct()
    return texts.withColumn("ts", page_time(F.col("text")))


def parse_listing_prices(spark: SparkSession, root: str) -> DataFrame:
    """Typed amount of every distinct raw price text of the feed, classified pages and newsletters."""
    feed = read_table(spark, root, "feed_listings").select("price")
    pages = classified_detail_rows(spark, root).select("price")
    letters = newsletter_rows(spark, root).select("price")
    prices = feed.union(pages).union(letters).where(F.col("price").isNotNull()).distinct()
    return prices.withColumn("amount", price_amount(F.col("price")))


def require_description(spark: SparkSession, root: str) -> DataFrame:
    """Extracted listings (classified, owner, newsletter) whose description is not empty."""
    from tidemark.plans.newsletter_jobs import normalized_newsletter

    cls = classified_detail_rows(spark, root).select("capture_id", "source", "link", "desc")
    own = owner_detail_rows(spark, root).select("capture_id", "source", "link", "desc")
    nl = normalized_newsletter(spark, root).select("capture_id", "source", "link", "desc")
    return L.require_description(cls.unionByName(own).unionByName(nl))


def filter_domains(spark: SparkSession, root: str, allowed=CRAWLED_DOMAINS) -> DataFrame:
    """Result and card links whose host is an allowed domain or a subdomain of one."""
    cols = ["source", "run_ts", "scope", "page_no", "pos", "url"]
    links = extract_result_links(spark, root).select(*cols).unionByName(extract_card_links(spark, root).select(*cols))
    return links.where(domain_allowed(F.col("url"), list(allowed)))


# ------------------------------------------------------------------ ordered cuts

def cut_nearby(spark: SparkSession, root: str) -> DataFrame:
    """Per classified index page, the result rows before the one matching the nearby banner's pid."""
    rows = classified_index(spark, root).select(*L.PAGE, F.explode("kept").alias("l"))
    return rows.select(*L.PAGE, F.col("l.pos").alias("pos"), F.col("l.pid").alias("pid"), F.col("l.url").alias("url"))


def sequence_links(spark: SparkSession, root: str) -> DataFrame:
    """Each scope's links numbered across its walked index pages (classified and owner)."""
    cols = ["source", "run_ts", "scope", "seq", "page_no", "pos", "url"]
    return classified_sequence(spark, root).select(*cols).unionByName(owner_sequence(spark, root).select(*cols))


def attach_pages(spark: SparkSession, root: str) -> DataFrame:
    """Sequenced links (classified and owner) left-joined to their lowest-id usable detail capture."""
    details = usable_captures(spark, root, ["detail"]).select("capture_id", "source", "run_ts", "request_url")
    return L.attach_pages(sequence_links(spark, root), details).select("source", "run_ts", "scope", "seq", "url", "capture_id")


def _time_state_before(spark: SparkSession, root: str, runs: DataFrame) -> DataFrame:
    return marks_before(runs, read_table(spark, root, "time_marks"))


def take_until_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Per scope and run, detail rows before the first dateless, missing or older-than-saved one."""
    rows = classified_attached(spark, root).checkpoint()
    state = _time_state_before(spark, root, rows)
    return L.take_until_watermark(rows, state).select("source", "run_ts", "scope", "seq", "link", "updated")


def head_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Per classified scope and run, the updated time of the first detail in sequence."""
    return L.head_timestamp(classified_attached(spark, root))


def distinct_links(spark: SparkSession, root: str) -> DataFrame:
    """One row per canonical listing URL per source and run among watermark-kept rows."""
    rows = classified_attached(spark, root).checkpoint()
    kept = L.take_until_watermark(rows, _time_state_before(spark, root, rows))
    return L.distinct_links(kept).select("source", "run_ts", "canonical_url", "scope", "seq")


def _owner_seen(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    return marks_before(rows, read_table(spark, root, "url_marks")).select("source", "run_ts", "url")


def take_until_seen(spark: SparkSession, root: str) -> DataFrame:
    """Owner links of each run before the first found in the saved URL list."""
    rows = owner_sequence(spark, root)
    kept = L.take_until_seen(rows, _owner_seen(spark, root, rows))
    return kept.select("source", "run_ts", "seq", "page_no", "pos", "url")


def page_heads(spark: SparkSession, root: str) -> DataFrame:
    """Per owner index page, the first link kept by the seen-URL cut."""
    rows = owner_sequence(spark, root)
    return L.page_heads(L.take_until_seen(rows, _owner_seen(spark, root, rows)))


# Expected-result SQL (DuckDB dialect, tables as views) stating what some of the jobs above return.
_OUTCOME_SQL = "CASE WHEN status BETWEEN 200 AND 299 AND html IS NOT NULL THEN 'usable' WHEN status = 403 THEN 'blocked' ELSE 'failed' END"

CLASSIFY_RESPONSES_SQL = f"""
SELECT DISTINCT capture_id, source, kind, status, {_OUTCOME_SQL} AS outcome FROM captures
"""

CAPTURE_HEALTH_BY_RUN_SQL = f"""
SELECT source, strftime(run_ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H-%M-%S') AS run_id, kind, outcome, count(*) AS n
FROM (SELECT DISTINCT capture_id, source, run_ts, kind, {_OUTCOME_SQL} AS outcome FROM captures) GROUP BY ALL
"""

LATE_CAPTURE_REPORT_SQL = """
WITH c AS (SELECT DISTINCT capture_id, source, run_ts, arrived_at FROM captures),
r AS (SELECT DISTINCT source, run_ts AS later_ts FROM run_log)
SELECT c.capture_id, c.source, c.run_ts, c.arrived_at, count(*) AS later_runs,
       CAST(epoch(c.arrived_at) - epoch(c.run_ts) AS BIGINT) AS delay_s
FROM c JOIN r ON r.source = c.source AND r.later_ts > c.run_ts AND r.later_ts <= c.arrived_at GROUP BY ALL
"""
