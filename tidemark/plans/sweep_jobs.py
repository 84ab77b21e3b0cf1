"""Dead-link sweep jobs over the sharded listing catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import run_id
from tidemark.operators import extract as X
from tidemark.operators import sweep as SW
from tidemark.operators.ranking import global_positions
from tidemark.plans.catalog_jobs import CATALOG_TABLES, SHARDS, read_catalog, write_catalog
from tidemark.session import new_job_dir
from tidemark.sources import feed as FS
from tidemark.sources.tables import read_table, usable_captures


def _indexed(spark: SparkSession, root: str) -> DataFrame:
    return SW.indexed_links(read_table(spark, root, "catalog_index"), read_table(spark, root, "catalog_records"))


def _cursor(spark: SparkSession, root: str):
    return SW.cursor_value(read_table(spark, root, "sweep_marks"))


def indexed_links(spark: SparkSession, root: str) -> DataFrame:
    """Catalog records in the score index, with their link."""
    return _indexed(spark, root)


def union_shards(spark: SparkSession, root: str) -> DataFrame:
    """Per shard with records or index entries: record and index-entry counts."""
    rec = read_table(spark, root, "catalog_records").groupBy("shard").agg(F.count(F.lit(1)).alias("records"))
    idx = read_table(spark, root, "catalog_index").groupBy("shard").agg(F.count(F.lit(1)).alias("index_entries"))
    both = rec.join(idx, "shard", "full_outer").where(F.col("shard").isin(*SHARDS))
    return both.select("shard", F.coalesce("records", F.lit(0)).alias("records"),
                       F.coalesce("index_entries", F.lit(0)).alias("index_entries"))


def sweep_batch(spark: SparkSession, root: str, n: int = SW.BATCH_SIZE) -> DataFrame:
    """The next ``n`` score-indexed catalog links after the saved cursor, wrapping to the start."""
    return SW.cyclic_head(_indexed(spark, root), _cursor(spark, root), n).select("seq", "shard", "id", "link")


def full_sweep_cycle(spark: SparkSession, root: str, n: int = SW.BATCH_SIZE) -> DataFrame:
    """Batch number in which each indexed key is first visited when sweeping from the saved cursor.

    Without deletions every batch but the last is full, so a key's batch is its
    position in cyclic order after the cursor divided by ``n``; positions come
    from a range-partitioned numbering, not a single-task window.
    """
    keys = _indexed(spark, root).select("shard", "id")
    cursor = _cursor(spark, root)
    if cursor is None:
        keys = keys.withColumn("_wrap", F.lit(False))
    else:
        cur = F.struct(F.lit(cursor[0]).cast("int").alias("shard"), F.lit(cursor[1]).alias("id"))
        keys = keys.withColumn("_wrap", F.struct("shard", "id") <= cur)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pos = global_positions(keys, ["_wrap", "shard", "id"], parts)
    return pos.select("shard", "id", (F.floor((F.col("position") - 1) / n) + 1).cast("int").alias("batch"))


def sweep_fold(spark: SparkSession, root: str, n: int = SW.BATCH_SIZE) -> DataFrame:
    """Replay every sweeper run in captures: (run_id, kind, seq, shard, id, link) batch, cursor and purge rows.

    Only the first ``n * (runs + 1)`` keys in cyclic order after the saved
    cursor can enter a batch, so that bounded set (a distributed top-k, sized by
    the run count) and the dead (run, key) pairs are all the fold receives; it
    runs as one group because each run's batch depends on every earlier purge.
    """
    captures = read_table(spark, root, "captures").where(F.col("kind") == "sweep")
    runs = captures.select(run_id(F.col("run_ts")).alias("run_id")).distinct()
    cur = _cursor(spark, root)
    candidates = SW.cyclic_head(_indexed(spark, root), cur, n * (runs.count() + 1))
    pages = X.sweep_pages(usable_captures(spark, root, ["sweep"])).where("dead")
    dead = pages.select(run_id(F.col("run_ts")).alias("run_id"), F.col("request_url").alias("link")).distinct()
    dead_keys = dead.join(candidates.select("shard", "id", "link"), "link").select("run_id", "shard", "id")

    def tagged(df: DataFrame, kind: str) -> DataFrame:
        cols = {"run_id": "string", "shard": "int", "id": "string", "link": "string"}
        return df.select(
            F.lit("sweep").alias("_g"), F.lit(kind).alias("kind"),
            *[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in cols.items()],
        )

    start = spark.range(1).select(
        F.lit(None if cur is None else cur[0]).cast("int").alias("shard"),
        F.lit(None if cur is None else cur[1]).cast("string").alias("id"),
    )
    rows = tagged(candidates, "key").unionByName(tagged(start, "cursor")).unionByName(tagged(runs, "run")).unionByName(
        tagged(dead_keys, "dead")
    )
    folded = rows.groupBy("_g").applyInPandas(lambda pdf: SW.fold_sweeps(pdf, n), SW.FOLD_SCHEMA)
    return folded.checkpoint()


def resolve_dead(spark: SparkSession, root: str) -> DataFrame:
    """Per sweeper run, the batch keys whose link was found dead."""
    return sweep_fold(spark, root).where(F.col("kind") == "purge").select("run_id", "shard", "id")


def dead_by_shard(spark: SparkSession, root: str) -> DataFrame:
    """Dead ids of each sweep grouped by shard, with a comma-joined report."""
    return SW.dead_by_shard(resolve_dead(spark, root))


def advance_sweep_state(spark: SparkSession, root: str) -> DataFrame:
    """The cursor each sweeper run saves: its full batch's last key, or NULL after a short batch."""
    return sweep_fold(spark, root).where(F.col("kind") == "cursor").select("run_id", "shard", "id")


def purge_catalog(spark: SparkSession, root: str, keys: DataFrame, out_root: str) -> None:
    """A catalog version without ``keys`` in ``out_root``."""
    keys = keys.select("shard", "id").distinct().checkpoint()
    write_catalog({name: SW.purge(read_table(spark, root, name), keys) for name in CATALOG_TABLES}, keys.select("shard").distinct(), out_root)


def dead_listing_sweep(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Whole sweep, run by run: save each run's cursor, then purge its dead keys from records and indexes.

    Writes the cursor versions, the purged catalog tables and the per-shard
    report under ``out_root``; returns one row per purged (run_id, shard, id).
    """
    fold = sweep_fold(spark, root)
    out_root = out_root or new_job_dir(spark, "dead_sweep")
    cursors = fold.where(F.col("kind") == "cursor").select(F.lit("sweeper").alias("source"), "run_id", "shard", "id")
    FS.write_state(cursors, out_root, "sweep")
    purged = fold.where(F.col("kind") == "purge").select("run_id", "shard", "id", "link")
    purge_catalog(spark, root, purged, out_root)
    SW.dead_by_shard(purged).write.mode("errorifexists").parquet(f"{out_root}/dead_by_shard")
    return purged


def purge_dead(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Catalog index rows left after removing the newest sweeper run's dead keys (records are purged alike).

    A newest run that found nothing dead purges nothing.
    """
    fold = sweep_fold(spark, root)
    newest = fold.where(F.col("kind") == "cursor").agg(F.max("run_id").alias("run_id"))
    keys = fold.where(F.col("kind") == "purge").select("run_id", "shard", "id").join(newest, "run_id", "left_semi")
    out_root = out_root or new_job_dir(spark, "purge_dead")
    purge_catalog(spark, root, keys, out_root)
    return read_catalog(spark, root, out_root, "catalog_index").select("shard", "index_name", "id", "score")


# Expected-result SQL (DuckDB dialect, tables as views) stating what some of the jobs above return.
INDEXED_LINKS_SQL = """
SELECT i.shard, i.id, r.link FROM catalog_index i JOIN catalog_records r ON r.shard = i.shard AND r.id = i.id
WHERE i.index_name = 'score'
"""

UNION_SHARDS_SQL = """
SELECT shard, coalesce(r.records, 0) AS records, coalesce(i.index_entries, 0) AS index_entries
FROM (SELECT shard, count(*) AS records FROM catalog_records GROUP BY shard) r
FULL OUTER JOIN (SELECT shard, count(*) AS index_entries FROM catalog_index GROUP BY shard) i USING (shard)
WHERE shard BETWEEN 0 AND 10
"""

_CYCLIC_SQL = """
WITH k AS (""" + INDEXED_LINKS_SQL + """),
cur AS (SELECT shard AS cs, id AS ci FROM sweep_marks ORDER BY run_id DESC LIMIT 1),
o AS (SELECT k.*, row_number() OVER (ORDER BY (cur.cs IS NOT NULL AND (k.shard < cur.cs OR (k.shard = cur.cs AND k.id <= cur.ci))),
                                     k.shard, k.id) AS pos
      FROM k LEFT JOIN cur ON TRUE)
"""

SWEEP_BATCH_SQL = _CYCLIC_SQL + "SELECT CAST(pos AS INTEGER) AS seq, shard, id, link FROM o WHERE pos <= 100"

FULL_SWEEP_CYCLE_SQL = _CYCLIC_SQL + "SELECT shard, id, CAST((pos - 1) // 100 + 1 AS INTEGER) AS batch FROM o"
