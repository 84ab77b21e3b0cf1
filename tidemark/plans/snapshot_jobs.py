"""Snapshot comparison jobs: which listings appeared or vanished between runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import post_id
from tidemark.operators import snapshots as snap
from tidemark.sources.tables import read_table


def _inputs(spark: SparkSession, root: str):
    return read_table(spark, root, "run_log"), read_table(spark, root, "feed_listings")


def current_run(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed run of each source."""
    return snap.current_run(read_table(spark, root, "run_log")).select("source", "run_id", "run_ts")


def baseline_run(spark: SparkSession, root: str) -> DataFrame:
    """Per source, the newest committed run with listings and its baseline at least 23 hours older."""
    run_log, feed = _inputs(spark, root)
    return snap.newest_pairs(run_log, feed).select("source", "current_run_id", "baseline_run_id")


def high_water_id(spark: SparkSession, root: str) -> DataFrame:
    """Greatest numeric post id of each written run."""
    return snap.high_water_id(read_table(spark, root, "feed_listings"))


def listing_post_ids(spark: SparkSession, root: str) -> DataFrame:
    """Numeric post id of every distinct listing link."""
    feed = read_table(spark, root, "feed_listings")
    return feed.select("link").distinct().withColumn("post_id", post_id(F.col("link")))


def snapshot_new_since_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Listings of each source's current run whose post id exceeds its baseline's highest."""
    run_log, feed = _inputs(spark, root)
    rows = snap.new_listings(feed, snap.newest_pairs(run_log, feed))
    return rows.select("source", "current_run_id", "baseline_run_id", "post_id", "link", "title")


def snapshot_vanished_since_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Baseline-run listings whose post id is absent from each source's current run."""
    run_log, feed = _inputs(spark, root)
    rows = snap.vanished_listings(feed, snap.newest_pairs(run_log, feed))
    return rows.select("source", "current_run_id", "baseline_run_id", "post_id", "link")


def new_listings(spark: SparkSession, root: str, pairs: DataFrame | None = None) -> DataFrame:
    """New rows for (source, current_run_id, baseline_run_id) pairs; by default consecutive feed runs."""
    feed = read_table(spark, root, "feed_listings")
    pairs = snap.consecutive_pairs(feed) if pairs is None else pairs
    return snap.new_listings(feed, pairs).select("source", "current_run_id", "baseline_run_id", "post_id", "link")


def vanished_listings(spark: SparkSession, root: str, pairs: DataFrame | None = None) -> DataFrame:
    """Vanished rows for run pairs; by default consecutive feed runs."""
    feed = read_table(spark, root, "feed_listings")
    pairs = snap.consecutive_pairs(feed) if pairs is None else pairs
    return snap.vanished_listings(feed, pairs).select("source", "current_run_id", "baseline_run_id", "post_id", "link")


def daily_listing_flow(spark: SparkSession, root: str) -> DataFrame:
    """Per source and UTC day: committed runs, and listings that appeared or vanished against each run's baseline."""
    run_log, feed = _inputs(spark, root)
    pairs = snap.all_pairs(run_log, feed)
    with_base = pairs.where(F.col("baseline_run_id").isNotNull())
    new = snap.new_listings(feed, with_base).groupBy("source", "current_run_id").agg(F.count(F.lit(1)).alias("new"))
    gone = snap.vanished_listings(feed, with_base).groupBy("source", "current_run_id").agg(
        F.count(F.lit(1)).alias("vanished")
    )
    per_run = (
        pairs.join(new, ["source", "current_run_id"], "left")
        .join(gone, ["source", "current_run_id"], "left")
        .withColumn("day", F.to_date("current_run_ts"))
    )
    return per_run.groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("runs"),
        F.coalesce(F.sum("new"), F.lit(0)).cast("bigint").alias("new"),
        F.coalesce(F.sum("vanished"), F.lit(0)).cast("bigint").alias("vanished"),
    )


def daily_digest(spark: SparkSession, root: str) -> DataFrame:
    """Each UTC day's new listings: one row per day, source and listing that is new against its run's baseline.

    A listing written by several runs of a day, or repeatedly, appears once, as the latest run has it.
    """
    run_log, feed = _inputs(spark, root)
    pairs = snap.all_pairs(run_log, feed).where(F.col("baseline_run_id").isNotNull())
    days = pairs.select("source", "current_run_id", F.to_date("current_run_ts").alias("day"))
    new = snap.new_listings(feed, pairs).join(days, ["source", "current_run_id"])
    latest = F.max(F.struct("current_run_id", "updated", "title", "price", "link")).alias("x")
    return new.groupBy("day", "source", "post_id").agg(latest).select("day", "source", "post_id", "x.title", "x.price", "x.link", "x.updated")


# Expected-result SQL (DuckDB dialect, tables as views) stating what the jobs above return.
_RUNS_SQL = r"""
WITH fr AS (SELECT *, TRY_CAST(NULLIF(regexp_extract(link, '/(\d+)\.html', 1), '') AS BIGINT) AS post_id FROM feed_listings),
wr AS (SELECT r.* FROM run_log r WHERE EXISTS (SELECT 1 FROM feed_listings f WHERE f.source = r.source AND f.run_id = r.run_id)),
cur AS (SELECT source, arg_max(run_id, run_ts) AS current_run_id, max(run_ts) AS current_run_ts
        FROM wr WHERE status = 'committed' GROUP BY source),
pairs AS (SELECT c.source, c.current_run_id, arg_max(b.run_id, b.run_ts) AS baseline_run_id
          FROM cur c JOIN wr b ON b.source = c.source AND b.status IN ('committed', 'archived')
           AND b.run_ts <= c.current_run_ts - INTERVAL 23 HOUR
          GROUP BY c.source, c.current_run_id)
"""

BASELINE_RUN_SQL = _RUNS_SQL + "SELECT source, current_run_id, baseline_run_id FROM pairs"

SNAPSHOT_NEW_SINCE_BASELINE_SQL = _RUNS_SQL + r"""
, hi AS (SELECT p.source, max(f.post_id) AS high_id FROM pairs p JOIN fr f ON f.source = p.source AND f.run_id = p.baseline_run_id GROUP BY p.source)
SELECT p.source, p.current_run_id, p.baseline_run_id, f.post_id, f.link, f.title
FROM pairs p JOIN hi h ON h.source = p.source
JOIN fr f ON f.source = p.source AND f.run_id = p.current_run_id
WHERE f.post_id > h.high_id
"""

SNAPSHOT_VANISHED_SINCE_BASELINE_SQL = _RUNS_SQL + r"""
SELECT p.source, p.current_run_id, p.baseline_run_id, b.post_id, b.link
FROM pairs p JOIN fr b ON b.source = p.source AND b.run_id = p.baseline_run_id
WHERE b.post_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM fr c WHERE c.source = p.source AND c.run_id = p.current_run_id AND c.post_id = b.post_id)
"""

CURRENT_RUN_SQL = """
SELECT source, arg_max(run_id, run_ts) AS run_id, max(run_ts) AS run_ts FROM run_log WHERE status = 'committed' GROUP BY source
"""

HIGH_WATER_ID_SQL = r"""
SELECT source, run_id, max(TRY_CAST(NULLIF(regexp_extract(link, '/(\d+)\.html', 1), '') AS BIGINT)) AS high_id
FROM feed_listings GROUP BY source, run_id
"""

LISTING_POST_IDS_SQL = r"""
SELECT DISTINCT link, TRY_CAST(NULLIF(regexp_extract(link, '/(\d+)\.html', 1), '') AS BIGINT) AS post_id FROM feed_listings
"""

_CONSECUTIVE_SQL = r"""
WITH fr AS (SELECT *, TRY_CAST(NULLIF(regexp_extract(link, '/(\d+)\.html', 1), '') AS BIGINT) AS post_id FROM feed_listings),
runs AS (SELECT DISTINCT source, run_id FROM feed_listings),
pairs AS (SELECT * FROM (SELECT source, run_id AS current_run_id, lag(run_id) OVER (PARTITION BY source ORDER BY run_id) AS baseline_run_id FROM runs) WHERE baseline_run_id IS NOT NULL)
"""

NEW_LISTINGS_SQL = _CONSECUTIVE_SQL + r"""
, hi AS (SELECT p.source, p.current_run_id, max(f.post_id) AS high_id FROM pairs p JOIN fr f ON f.source = p.source AND f.run_id = p.baseline_run_id GROUP BY ALL)
SELECT p.source, p.current_run_id, p.baseline_run_id, f.post_id, f.link
FROM pairs p JOIN hi h USING (source, current_run_id) JOIN fr f ON f.source = p.source AND f.run_id = p.current_run_id
WHERE f.post_id > h.high_id
"""

VANISHED_LISTINGS_SQL = _CONSECUTIVE_SQL + r"""
SELECT p.source, p.current_run_id, p.baseline_run_id, b.post_id, b.link
FROM pairs p JOIN fr b ON b.source = p.source AND b.run_id = p.baseline_run_id
WHERE b.post_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM fr c WHERE c.source = p.source AND c.run_id = p.current_run_id AND c.post_id = b.post_id)
"""

DAILY_LISTING_FLOW_SQL = r"""
WITH fr AS (SELECT *, TRY_CAST(NULLIF(regexp_extract(link, '/(\d+)\.html', 1), '') AS BIGINT) AS post_id FROM feed_listings),
wr AS (SELECT r.* FROM run_log r WHERE EXISTS (SELECT 1 FROM feed_listings f WHERE f.source = r.source AND f.run_id = r.run_id)),
pairs AS (
  SELECT c.source, c.run_id AS current_run_id, c.run_ts,
         (SELECT arg_max(b.run_id, b.run_ts) FROM wr b WHERE b.source = c.source AND b.status IN ('committed', 'archived')
            AND b.run_ts <= c.run_ts - INTERVAL 23 HOUR) AS baseline_run_id
  FROM wr c WHERE c.status = 'committed'),
hi AS (SELECT source, run_id, max(post_id) AS high_id FROM fr GROUP BY ALL),
counts AS (
  SELECT p.*,
    (SELECT count(*) FROM fr f JOIN hi h ON h.source = p.source AND h.run_id = p.baseline_run_id
      WHERE f.source = p.source AND f.run_id = p.current_run_id AND f.post_id > h.high_id) AS new,
    (SELECT count(*) FROM fr b WHERE p.baseline_run_id IS NOT NULL AND b.source = p.source AND b.run_id = p.baseline_run_id
      AND b.post_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fr c WHERE c.source = p.source AND c.run_id = p.current_run_id AND c.post_id = b.post_id)) AS vanished
  FROM pairs p)
SELECT source, CAST(run_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS runs, sum(new) AS new, sum(vanished) AS vanished
FROM counts GROUP BY ALL
"""
