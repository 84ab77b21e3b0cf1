"""The sharded listing catalog: its versions, and the jobs that fill and mend it.

A new version holds only the shards that change, and names them; readers take the others from the
version before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import post_id
from tidemark.operators import snapshots as snap
from tidemark.session import new_job_dir
from tidemark.sources.tables import read_table

SHARDS = range(11)
CATALOG_TABLES = ("catalog_records", "catalog_index")


def write_catalog(tables: dict[str, DataFrame], shards: DataFrame, out_root: str) -> None:
    """Write the rows that ``tables`` (by name) have in ``shards`` as a new version in ``out_root``."""
    for name in CATALOG_TABLES:
        tables[name].join(shards, "shard", "left_semi").write.mode("errorifexists").partitionBy("shard").parquet(f"{out_root}/{name}")
    shards.coalesce(1).write.mode("errorifexists").parquet(f"{out_root}/shards")


def read_catalog(spark: SparkSession, root: str, out_root: str, name: str) -> DataFrame:
    """A catalog table as written in ``out_root``, with the untouched shards of ``root``."""
    before = read_table(spark, root, name)
    written = spark.read.schema(before.schema).parquet(f"{out_root}/{name}")
    return before.join(spark.read.schema("shard int").parquet(f"{out_root}/shards"), "shard", "left_anti").unionByName(written)


def loaded_listings(feed: DataFrame, run_log: DataFrame) -> DataFrame:
    """The listings to load: of each source's newest committed run with listings, one row per id.

    Of several rows with one id the latest updated wins, then the latest posted, then the greatest link,
    title and price; null loses.  Rows without an id or a posting time are left out.
    """
    current = snap.current_run(snap.runs_with_feed(run_log, feed)).select("source", "run_id")
    rows = feed.join(current, ["source", "run_id"], "left_semi").where("id is not null and posted is not null")
    best = rows.groupBy("id").agg(F.max(F.struct("updated", "posted", "link", "title", "price")).alias("l"))
    return best.select("id", "l.link", "l.title", "l.price", "l.posted")


def refresh_catalog(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Load each source's current run into the catalog; returns all records, each added, updated or kept.

    A known listing is updated in every shard that holds its id.  A new one goes to the shard that its id
    is hashed to, so loading a run twice changes nothing, and gets a score entry, which is what makes the
    dead-link sweep visit it.
    """
    records, index = (read_table(spark, root, name) for name in CATALOG_TABLES)
    fields = ["link", "title", "price", "posted"]
    loaded = loaded_listings(read_table(spark, root, "feed_listings"), read_table(spark, root, "run_log")).checkpoint()
    new = loaded.select("id", F.struct(*fields).alias("new"))
    known = records.select("shard", "id", F.struct(*fields).alias("old")).join(new, "id", "left")
    changed = F.col("new").isNotNull() & ~F.col("new").eqNullSafe(F.col("old"))
    known = known.select("shard", "id", F.coalesce("new", "old").alias("r"), F.when(changed, "updated").otherwise("kept").alias("change"))
    added = new.join(records, "id", "left_anti").select(
        (F.crc32("id") % len(SHARDS)).cast("int").alias("shard"), "id", F.col("new").alias("r"), F.lit("added").alias("change"))
    catalog = known.unionByName(added).select("shard", "id", *[f"r.{x}" for x in fields], "change").checkpoint()

    score = F.unix_seconds("posted").cast("double").alias("score")
    entries = catalog.where("change = 'added'").select("shard", F.lit("score").alias("index_name"), "id", score)
    tables = {"catalog_records": catalog.select(*records.columns), "catalog_index": index.unionByName(entries)}
    write_catalog(tables, catalog.where("change != 'kept'").select("shard").distinct(), out_root or new_job_dir(spark, "refresh_catalog"))
    return catalog


def repair_catalog(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Mend the catalog: one record per link, no index entry without a record, a score entry for each record.

    Of several records with one link stays first the one whose id is the link's post id, then the latest
    posted, then that of the least shard and id.  Returns the new index with the links of its records.
    """
    records, index = (read_table(spark, root, name) for name in CATALOG_TABLES)
    other_id = ~F.coalesce(post_id(F.col("link")).cast("string") == F.col("id"), F.lit(False))
    age = F.coalesce(-F.unix_micros("posted"), F.lit(2**63 - 1))
    kept = records.groupBy("link").agg(F.min(F.struct(other_id.alias("other"), age.alias("age"), "shard", "id")).alias("best"))
    kept = kept.select("best.shard", "best.id", "link").checkpoint()
    entries = index.join(kept, ["shard", "id"]).select("shard", "index_name", "id", "link", "score", F.lit("kept").alias("change"))
    scored = index.where("index_name = 'score'").select("shard", "id")
    missing = kept.join(records, ["shard", "id", "link"]).join(scored, ["shard", "id"], "left_anti").dropDuplicates(["shard", "id"])
    score = F.coalesce(F.unix_seconds("posted"), F.lit(0)).cast("double").alias("score")
    added = missing.select("shard", F.lit("score").alias("index_name"), "id", "link", score, F.lit("added").alias("change"))
    mended = entries.unionByName(added).checkpoint()

    left = records.join(kept, ["shard", "id", "link"], "left_semi")
    lost = records.join(kept, ["shard", "id", "link"], "left_anti").select("shard").unionByName(index.join(kept, ["shard", "id"], "left_anti").select("shard"))
    touched = lost.unionByName(added.select("shard")).distinct()
    write_catalog({"catalog_records": left, "catalog_index": mended.select(*index.columns)}, touched, out_root or new_job_dir(spark, "repair_catalog"))
    return mended
