"""Run inventory, saved state and table maintenance: retention, archives, rollback, replication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import post_id
from tidemark.operators import snapshots as snap
from tidemark.session import new_job_dir
from tidemark.sources import feed as FS
from tidemark.sources.schemas import STATE_TABLES
from tidemark.sources.tables import read_table

READABLE = ("committed", "staged")
# Default disk capacity for the retention rule: runs are archived once the old ones exceed 1% of it.
DEFAULT_CAPACITY_KB = 1_000_000
RETENTION_DAYS = 20


def _state_versions(spark: SparkSession, root: str) -> DataFrame:
    parts = [read_table(spark, root, t).select(F.lit(k).alias("kind"), "source", "run_id") for k, t in STATE_TABLES.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Per state kind and source, the newest saved version (run ids sort in time order)."""
    return _state_versions(spark, root).groupBy("kind", "source").agg(F.max("run_id").alias("run_id"))


def list_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every inventory run with its listing row count (0 when it wrote none)."""
    counts = read_table(spark, root, "feed_listings").groupBy("source", "run_id").agg(F.count(F.lit(1)).alias("rows"))
    runs = read_table(spark, root, "run_log")
    return runs.join(counts, ["source", "run_id"], "left").select(
        "source", "run_id", "run_ts", "status", "size_kb", F.coalesce("rows", F.lit(0)).alias("rows")
    )


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """Listing rows of readable (committed or staged) runs, tagged with run time and post id."""
    feed = read_table(spark, root, "feed_listings")
    runs = read_table(spark, root, "run_log").where(F.col("status").isin(*READABLE)).select("source", "run_id", "run_ts")
    return feed.join(runs, ["source", "run_id"]).select(
        "source", "run_id", "run_ts", post_id(F.col("link")).alias("post_id"), "id", "link", "title", "updated"
    )


def export_feed_json(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Committed runs' listings as JSON Lines in the original feed format, one file per source and run."""
    feed = read_table(spark, root, "feed_listings")
    committed = read_table(spark, root, "run_log").where(F.col("status") == "committed").select("source", "run_id")
    lines = FS.feed_json_lines(feed.join(committed, ["source", "run_id"], "left_semi"))
    path = f"{out_root or new_job_dir(spark, 'feed_json')}/json"
    FS.write_json_lines(lines, path)
    return spark.read.format("text").schema("value string, source string, run_id string").load(path).select(
        "source", "run_id", F.col("value").alias("line")
    )


def candidates(run_log: DataFrame, days: int = RETENTION_DAYS) -> DataFrame:
    """Committed runs at least ``days`` older than their source's current run."""
    current = snap.current_run(run_log).select("source", F.col("run_ts").alias("current_ts"))
    old = run_log.where(F.col("status") == "committed").join(current, "source")
    return old.where(F.col("run_ts") <= F.col("current_ts") - F.make_dt_interval(F.lit(days)))


def retention_plan_of(run_log: DataFrame, capacity_kb: int, days: int = RETENTION_DAYS) -> DataFrame:
    c = candidates(run_log, days)
    plan = c.groupBy("source").agg(
        F.min_by("run_id", "run_ts").alias("first_run_id"),
        F.max_by("run_id", "run_ts").alias("last_run_id"),
        F.sum("size_kb").alias("total_kb"),
        F.count(F.lit(1)).alias("run_count"),
    )
    return plan.where(F.col("total_kb") > F.lit(capacity_kb // 100))


def retention_plan(spark: SparkSession, root: str, capacity_kb: int = DEFAULT_CAPACITY_KB) -> DataFrame:
    """Per source, committed runs 20+ days older than the current run, chosen when they exceed 1% of capacity."""
    plan = retention_plan_of(read_table(spark, root, "run_log"), capacity_kb)
    return plan.select("source", "first_run_id", "last_run_id", "total_kb")


def archive_old_runs(spark: SparkSession, root: str, capacity_kb: int = DEFAULT_CAPACITY_KB,
                     out_root: str | None = None) -> DataFrame:
    """Pack each selected source's old runs into one compressed archive '<first>..<last>'.

    The archive is written and its row count checked against the source rows.
    Only then follows an inventory that marks the runs archived, through which
    readers of the listings no longer see them; other runs are not touched.
    """
    run_log = read_table(spark, root, "run_log")
    plan = retention_plan_of(run_log, capacity_kb).withColumn(
        "archive_name", F.concat_ws("..", "first_run_id", "last_run_id")
    )
    chosen = candidates(run_log).join(plan.select("source", "archive_name"), "source")
    out_root = out_root or new_job_dir(spark, "archive")
    feed = read_table(spark, root, "feed_listings")
    rows = feed.join(chosen.select("source", "run_id", "archive_name"), ["source", "run_id"])
    rows.write.mode("errorifexists").option("compression", "zstd").partitionBy("source", "archive_name").parquet(
        f"{out_root}/archives"
    )
    expected = feed.select("source", "run_id").join(chosen, ["source", "run_id"]).count()
    stored = spark.read.schema(rows.schema).parquet(f"{out_root}/archives").count()
    if stored != expected:
        raise RuntimeError(f"archive holds {stored} rows, expected {expected}; originals kept")
    archived = chosen.select("source", "run_id", F.lit("archived").alias("new_status"))
    inventory = run_log.join(archived, ["source", "run_id"], "left").select(
        "source", "run_id", "run_ts", F.coalesce("new_status", "status").alias("status"), "size_kb"
    )
    inventory.write.mode("errorifexists").parquet(f"{out_root}/runs")
    return plan.select("source", "first_run_id", "last_run_id", "archive_name", "run_count", "total_kb")


def rolled_back_inventory(run_log: DataFrame, source: str | None = None) -> DataFrame:
    """The inventory after undoing, per source, the newest staged run, else the newest committed run."""
    scope = run_log if source is None else run_log.where(F.col("source") == source)
    live = scope.where(F.col("status").isin("staged", "committed"))
    w = Window.partitionBy("source").orderBy((F.col("status") == "staged").desc(), F.col("run_ts").desc())
    pick = live.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(
        "source", "run_id", F.lit("rolled_back").alias("new_status")
    )
    return scope.join(pick, ["source", "run_id"], "left").select(
        "source", "run_id", "run_ts", F.coalesce("new_status", "status").alias("status"), "size_kb"
    )


def rollback_run(spark: SparkSession, root: str, source: str | None = None, out_root: str | None = None) -> DataFrame:
    """Undo the staged run of a source (or of every source), else its current committed run.

    Readers of listings join through the inventory, whose new version is written
    here.  The saved state is written anew without the run's versions, so that
    the next ingest starts from the state before it.
    """
    inventory = rolled_back_inventory(read_table(spark, root, "run_log"), source)
    out_root = out_root or new_job_dir(spark, "rollback")
    for kind, table in STATE_TABLES.items():
        visible_state(spark, root, kind, inventory).write.mode("errorifexists").parquet(f"{out_root}/{table}.parquet")
    inventory.write.mode("errorifexists").parquet(f"{out_root}/runs")
    return spark.read.schema(inventory.schema).parquet(f"{out_root}/runs")


def visible_state(spark: SparkSession, root: str, kind: str, inventory: DataFrame) -> DataFrame:
    """State versions of ``kind`` whose run was not rolled back in ``inventory``."""
    hidden = inventory.where(F.col("status") == "rolled_back").select("source", "run_id")
    return read_table(spark, root, STATE_TABLES[kind]).join(hidden, ["source", "run_id"], "left_anti")


def replicate_missing_state(spark: SparkSession, root: str, replica: DataFrame | None = None,
                            out_root: str | None = None) -> DataFrame:
    """Per source, the newest saved state version a replica lacks; its state rows are copied to the replica."""
    versions = _state_versions(spark, root).select("source", "run_id").distinct()
    newest = versions.groupBy("source").agg(F.max("run_id").alias("run_id"))
    missing = newest if replica is None else newest.join(replica.select("source", "run_id"), ["source", "run_id"], "left_anti")
    dest = out_root or new_job_dir(spark, "replica")
    for kind, table in STATE_TABLES.items():
        rows = read_table(spark, root, table).join(missing, ["source", "run_id"], "left_semi")
        rows.write.mode("append").partitionBy("source", "run_id").parquet(f"{dest}/{kind}")
    return missing


# Expected-result SQL (DuckDB dialect, tables as views) stating what some of the jobs above return.
LATEST_STATE_SQL = """
SELECT kind, source, max(run_id) AS run_id FROM (
  SELECT 'time' AS kind, source, run_id FROM time_marks UNION ALL
  SELECT 'url', source, run_id FROM url_marks UNION ALL
  SELECT 'week', source, run_id FROM week_marks UNION ALL
  SELECT 'sweep', source, run_id FROM sweep_marks) GROUP BY ALL
"""

LIST_RUNS_SQL = """
SELECT r.source, r.run_id, r.run_ts, r.status, r.size_kb,
       (SELECT count(*) FROM feed_listings f WHERE f.source = r.source AND f.run_id = r.run_id) AS rows
FROM run_log r
"""

READ_FEED_SQL = r"""
SELECT f.source, f.run_id, r.run_ts, TRY_CAST(NULLIF(regexp_extract(f.link, '/(\d+)\.html', 1), '') AS BIGINT) AS post_id,
       f.id, f.link, f.title, f.updated
FROM feed_listings f JOIN run_log r ON r.source = f.source AND r.run_id = f.run_id
WHERE r.status IN ('committed', 'staged')
"""

RETENTION_PLAN_SQL = f"""
WITH cur AS (SELECT source, max(run_ts) AS cur_ts FROM run_log WHERE status = 'committed' GROUP BY source),
c AS (SELECT r.* FROM run_log r JOIN cur USING (source)
      WHERE r.status = 'committed' AND r.run_ts <= cur.cur_ts - INTERVAL {RETENTION_DAYS} DAY)
SELECT source, arg_min(run_id, run_ts) AS first_run_id, arg_max(run_id, run_ts) AS last_run_id, sum(size_kb) AS total_kb
FROM c GROUP BY source HAVING sum(size_kb) > {DEFAULT_CAPACITY_KB // 100}
"""
