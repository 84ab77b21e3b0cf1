"""Reports over written listings and saved state: lifecycles, prices, distinct counts and freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.comparables import comparable_prices
from tidemark.operators.dedupe import near_duplicate_groups
from tidemark.functions.text import bedrooms, post_id, price_amount
from tidemark.functions.urls import listing_area, listing_category, listing_site, url_path
from tidemark.operators.spam import score_spam
from tidemark.sources.tables import CLASSIFIED_SOURCES, read_table

# Relative standard error of the distinct-listing estimate.
DISTINCT_RSD = 0.01
# Accuracy of the approximate quantiles (rank error about 1 / accuracy of the group size).
QUANTILE_ACCURACY = 10_000


def listing_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Per classified listing (source, post id): first and last run, runs and rows written, last update."""
    feed = read_table(spark, root, "feed_listings").withColumn("post_id", post_id(F.col("link")))
    runs = read_table(spark, root, "run_log").where(F.col("status") != "rolled_back").select("source", "run_id", "run_ts")
    rows = feed.where(F.col("post_id").isNotNull()).join(runs, ["source", "run_id"])
    return rows.groupBy("source", "post_id").agg(
        F.min("run_ts").alias("first_run_ts"),
        F.max("run_ts").alias("last_run_ts"),
        F.count_distinct("run_id").alias("runs"),
        F.count(F.lit(1)).alias("rows"),
        F.max("updated").alias("last_updated"),
    )


def approx_distinct_listings(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct links per source and UTC day of the run (HyperLogLog++, 1% relative error)."""
    feed = read_table(spark, root, "feed_listings").select("source", "run_id", "link")
    runs = read_table(spark, root, "run_log").select("source", "run_id", F.to_date("run_ts").alias("day")).distinct()
    return feed.join(runs, ["source", "run_id"]).groupBy("source", "day").agg(
        F.greatest(F.approx_count_distinct("link", DISTINCT_RSD), F.lit(1)).cast("bigint").alias("distinct_links")
    )


def _priced(feed: DataFrame) -> DataFrame:
    return feed.select(
        listing_site(F.col("link")).alias("site"),
        listing_area(F.col("link")).alias("area"),
        listing_category(F.col("link")).alias("category"),
        price_amount(F.col("price")).alias("amount"),
        *feed.columns,
    )


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate price quartiles per site and category over priced feed rows (repeats count)."""
    rows = _priced(read_table(spark, root, "feed_listings")).where(F.col("amount").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    out = rows.groupBy("site", "category").agg(q.alias("q"))
    return out.select("site", "category", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def price_summary_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Per site, area and category: distinct listings, priced ones, min, max, mean and lower median price.

    The lower median is exact: amounts are first counted per distinct value
    (so one large group never has to sit in one task as raw rows), and a
    running count over the distinct values finds the smallest amount with at
    least half of the priced listings at or below it.
    """
    feed = read_table(spark, root, "feed_listings").withColumn("post_id", post_id(F.col("link")))
    latest = (
        feed.where(F.col("post_id").isNotNull())
        .groupBy("source", "post_id")
        .agg(F.max(F.struct("updated", "run_id", "link", "price")).alias("r"))
        .select("source", "post_id", "r.link", "r.price")
    )
    rows = _priced(latest)
    keys = ["site", "area", "category"]
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("amount").alias("priced"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.avg(F.col("amount").cast("double")).alias("mean_amount"),
    )
    values = rows.where(F.col("amount").isNotNull()).groupBy(*keys, "amount").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(*keys).orderBy("amount").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = values.withColumn("cum", F.sum("c").over(w)).withColumn("total", F.sum("c").over(Window.partitionBy(*keys)))
    median = values.where(F.col("cum") * 2 >= F.col("total")).groupBy(*keys).agg(F.min("amount").alias("median_amount"))
    joined = stats.alias("s").join(
        median.alias("m"), [F.col(f"s.{k}").eqNullSafe(F.col(f"m.{k}")) for k in keys], "left"
    )
    return joined.select(*[F.col(f"s.{k}") for k in keys], "n", "priced", "min_amount", "max_amount",
                         "mean_amount", F.col("m.median_amount"))


def compare_prices(spark: SparkSession, root: str) -> DataFrame:
    """Each priced and placed listing against the ten nearest similar ones, to show bargains and suspicious offers.

    A listing is its post id, whatever its source; its newest row counts, and rolled-back runs do not.
    """
    undone = read_table(spark, root, "run_log").where("status = 'rolled_back'").select("source", "run_id")
    before_slug = F.regexp_extract(url_path(F.col("link")), r"^(.*?)/d/", 1)
    rows = read_table(spark, root, "feed_listings").join(undone, ["source", "run_id"], "left_anti").select(
        "updated", "run_id", "link", price_amount(F.col("price")).alias("amount"), bedrooms(F.col("attrs")).alias("bedrooms"),
        F.col("coords.lat").alias("lat"), F.col("coords.lon").alias("lon"), post_id(F.col("link")).alias("post_id"))
    rows = rows.where("post_id is not null and amount > 0 and lat between -90 and 90 and lon between -180 and 180")
    newest = F.max(F.struct("updated", "run_id", "link", "amount", "bedrooms", "lat", "lon")).alias("row")
    category = F.nullif(F.substring_index(before_slug, "/", -1), F.lit("")).alias("category")
    listings = rows.groupBy("post_id").agg(newest).select("post_id", "row.*")
    return comparable_prices(listings.select("post_id", "link", category, "bedrooms", "amount", "lat", "lon"))


def scope_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per classified scope: newest saved time, newest captured run, and the lag between them in seconds."""
    marks = read_table(spark, root, "time_marks")
    saved = marks.groupBy("source", "scope").agg(F.max_by("watermark", "run_id").alias("last_watermark"))
    caps = read_table(spark, root, "captures").where(
        F.col("source").isin(*CLASSIFIED_SOURCES) & F.col("scope").isNotNull()
    )
    seen = caps.groupBy("source", "scope").agg(F.max("run_ts").alias("last_capture"))
    both = saved.join(seen, ["source", "scope"], "full_outer")
    lag = F.unix_seconds(F.col("last_capture")) - F.unix_seconds(F.col("last_watermark"))
    return both.select("source", "scope", "last_watermark", "last_capture", lag.alias("lag_s"))



def spam_scoring(spark: SparkSession, root: str) -> DataFrame:
    """How likely each listing is spam, by what readers said of others."""
    return score_spam(read_table(spark, root, "feed_listings"), read_table(spark, root, "listing_reviews"))


# Expected-result SQL (DuckDB dialect, tables as views) stating what some of the jobs above return.
LISTING_LIFECYCLE_SQL = r"""
WITH f AS (SELECT *, TRY_CAST(NULLIF(regexp_extract(link, '/(\d+)\.html', 1), '') AS BIGINT) AS post_id FROM feed_listings)
SELECT f.source, f.post_id, min(r.run_ts) AS first_run_ts, max(r.run_ts) AS last_run_ts,
       count(DISTINCT f.run_id) AS runs, count(*) AS rows, max(f.updated) AS last_updated
FROM f JOIN run_log r ON r.source = f.source AND r.run_id = f.run_id
WHERE f.post_id IS NOT NULL AND r.status <> 'rolled_back' GROUP BY ALL
"""

SCOPE_FRESHNESS_SQL = """
WITH s AS (SELECT source, scope, watermark AS last_watermark FROM (
             SELECT *, row_number() OVER (PARTITION BY source, scope ORDER BY run_id DESC) AS rn FROM time_marks) WHERE rn = 1),
c AS (SELECT source, scope, max(run_ts) AS last_capture FROM captures
      WHERE source IN ('metro_ny', 'boroughs', 'bayarea', 'queens', 'autos') AND scope IS NOT NULL GROUP BY ALL)
SELECT source, scope, s.last_watermark, c.last_capture,
       CAST(epoch(c.last_capture) - epoch(s.last_watermark) AS BIGINT) AS lag_s
FROM s FULL OUTER JOIN c USING (source, scope)
"""

PRICE_SUMMARY_BY_AREA_SQL = r"""
WITH f AS (SELECT *, TRY_CAST(NULLIF(regexp_extract(link, '/(\d+)\.html', 1), '') AS BIGINT) AS post_id FROM feed_listings),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, post_id ORDER BY updated DESC NULLS LAST, run_id DESC) AS rn
                      FROM f WHERE post_id IS NOT NULL) WHERE rn = 1),
p AS (SELECT *, regexp_replace(regexp_extract(link, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)', 1), '(/d/[^/]*)?/[^/]*$', '') AS rest,
             NULLIF(split_part(lower(regexp_replace(regexp_extract(link, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1), '^.*@', '')), '.', 1), '') AS site,
             TRY_CAST(replace(NULLIF(regexp_extract(trim(price), '(\d[\d,]*(?:\.\d+)?)', 1), ''), ',', '') AS DECIMAL(12,2)) AS amount
      FROM l),
q AS (SELECT *, list_filter(string_split(rest, '/'), lambda x: x <> '') AS dirs FROM p)
SELECT site, CASE WHEN len(dirs) = 2 THEN dirs[1] END AS area, CASE WHEN len(dirs) IN (1, 2) THEN dirs[len(dirs)] END AS category,
       count(*) AS n, count(amount) AS priced, min(amount) AS min_amount, max(amount) AS max_amount,
       avg(CAST(amount AS DOUBLE)) AS mean_amount, percentile_disc(0.5) WITHIN GROUP (ORDER BY amount) AS median_amount
FROM q GROUP BY ALL
"""


def near_duplicate_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listings grouped with their reposts and copies across ids and sources (groups of two or more).

    A listing is a distinct (source, link); ``group_id`` is the smallest
    member's "source|link" key and ``group_size`` counts distinct listings.
    """
    feed = read_table(spark, root, "feed_listings")
    nodes = feed.groupBy("source", "link").agg(F.max_by("desc", "run_id").alias("desc"), F.max_by("title", "run_id").alias("title"))
    nodes = nodes.withColumn("node", F.concat_ws("|", "source", "link"))
    out = nodes.join(near_duplicate_groups(nodes).hint("merge"), "node")
    return out.select(F.col("group").alias("group_id"), "group_size", "source", "link",
                      post_id(F.col("link")).alias("post_id"), "title")
