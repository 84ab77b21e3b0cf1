"""Run snapshots: current and baseline runs, high-water post ids, new and vanished listings.

A snapshot is the set of listing rows one run of a source wrote.  The baseline
of a run is the newest earlier run at least ``lag_hours`` older (an as-of join
on run time); a listing is *new* when its numeric post id exceeds the
baseline's highest, and *vanished* when a baseline post id is absent from the
current run.  Everything is expressed as aggregates and equi-joins keyed by
``(source, run_id)``, so the feed is scanned once per side and only narrow
``(source, run_id, post_id)`` rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import post_id

BASELINE_STATUSES = ("committed", "archived")
READABLE_STATUSES = ("committed", "staged")


def with_post_id(feed: DataFrame) -> DataFrame:
    return feed.withColumn("post_id", post_id(F.col("link")))


def runs_with_feed(run_log: DataFrame, feed: DataFrame) -> DataFrame:
    """Inventory rows of runs that wrote at least one listing row."""
    written = feed.select("source", "run_id").distinct()
    return run_log.join(written, ["source", "run_id"], "left_semi")


def current_run(run_log: DataFrame) -> DataFrame:
    """Newest committed run per source: (source, run_id, run_ts)."""
    return (
        run_log.where(F.col("status") == "committed")
        .groupBy("source")
        .agg(F.max_by("run_id", "run_ts").alias("run_id"), F.max("run_ts").alias("run_ts"))
    )


def baseline_pairs(runs: DataFrame, current: DataFrame, lag_hours: int = 23) -> DataFrame:
    """As-of join: for each current run, the newest baseline-eligible run at or before its time minus the lag.

    ``runs`` are the candidate runs (inventory rows with feed rows); ``current``
    holds (source, run_id, run_ts) of the runs to compare.  Current runs without
    a baseline keep a NULL ``baseline_run_id``.
    """
    cand = runs.where(F.col("status").isin(*BASELINE_STATUSES)).select(
        "source", F.col("run_id").alias("b_run_id"), F.col("run_ts").alias("b_run_ts")
    )
    cur = current.select("source", F.col("run_id").alias("current_run_id"), F.col("run_ts").alias("current_run_ts"))
    cond = (cur["source"] == cand["source"]) & (
        cand["b_run_ts"] <= cur["current_run_ts"] - F.make_dt_interval(F.lit(0), F.lit(lag_hours))
    )
    return (
        cur.join(cand, cond, "left")
        .groupBy(cur["source"], "current_run_id", "current_run_ts")
        .agg(F.max_by("b_run_id", "b_run_ts").alias("baseline_run_id"))
    )


def newest_pairs(run_log: DataFrame, feed: DataFrame, lag_hours: int = 23) -> DataFrame:
    """Per source, the newest committed run with feed rows and its baseline (sources without one are dropped)."""
    runs = runs_with_feed(run_log, feed)
    return baseline_pairs(runs, current_run(runs), lag_hours).where(F.col("baseline_run_id").isNotNull())


def all_pairs(run_log: DataFrame, feed: DataFrame, lag_hours: int = 23) -> DataFrame:
    """Every committed run with feed rows and its baseline (NULL when there is none)."""
    runs = runs_with_feed(run_log, feed)
    current = runs.where(F.col("status") == "committed").select("source", "run_id", "run_ts")
    return baseline_pairs(runs, current, lag_hours)


def consecutive_pairs(feed: DataFrame) -> DataFrame:
    """Each run of a source paired with the previous run of that source in the feed (run ids sort by time)."""
    runs = feed.select("source", "run_id").distinct()
    w = Window.partitionBy("source").orderBy("run_id")
    return (
        runs.withColumn("baseline_run_id", F.lag("run_id").over(w))
        .where(F.col("baseline_run_id").isNotNull())
        .select("source", F.col("run_id").alias("current_run_id"), "baseline_run_id")
    )


def high_water_id(feed: DataFrame) -> DataFrame:
    """Greatest numeric post id per written run; NULL when no row of the run has one."""
    return with_post_id(feed).groupBy("source", "run_id").agg(F.max("post_id").alias("high_id"))


def new_listings(feed: DataFrame, pairs: DataFrame) -> DataFrame:
    """Current-run rows whose post id exceeds the baseline run's highest post id.

    Repeated rows are kept; rows without a post id are ignored; a baseline
    without any post id yields nothing.
    """
    rows = with_post_id(feed).where(F.col("post_id").isNotNull())
    p = pairs.select("source", "current_run_id", "baseline_run_id")
    current = rows.join(p.withColumnRenamed("current_run_id", "run_id"), ["source", "run_id"]).withColumnRenamed(
        "run_id", "current_run_id"
    )
    high = (
        rows.join(p.select("source", F.col("baseline_run_id").alias("run_id")).distinct(), ["source", "run_id"], "left_semi")
        .groupBy("source", "run_id")
        .agg(F.max("post_id").alias("high_id"))
        .withColumnRenamed("run_id", "baseline_run_id")
    )
    return current.join(high, ["source", "baseline_run_id"]).where(F.col("post_id") > F.col("high_id")).drop("high_id")


def vanished_listings(feed: DataFrame, pairs: DataFrame) -> DataFrame:
    """Baseline-run rows whose post id no current-run row of the same source has (repeats kept)."""
    rows = with_post_id(feed).where(F.col("post_id").isNotNull())
    p = pairs.select("source", "current_run_id", "baseline_run_id")
    base = rows.join(p.withColumnRenamed("baseline_run_id", "run_id"), ["source", "run_id"]).withColumnRenamed(
        "run_id", "baseline_run_id"
    )
    seen = (
        rows.join(p.select("source", F.col("current_run_id").alias("run_id")).distinct(), ["source", "run_id"])
        .select("source", F.col("run_id").alias("current_run_id"), "post_id")
        .distinct()
    )
    return base.join(seen, ["source", "current_run_id", "post_id"], "left_anti")
