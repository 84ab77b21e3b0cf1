"""Scans of the engine's tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import ready
from tidemark.sources.schemas import TABLES

CLASSIFIED_SOURCES = ("metro_ny", "boroughs", "bayarea", "queens", "autos")
OWNER_SOURCES = ("owner_direct",)
NEWSLETTER_SOURCES = ("weekly_letter",)


def read_table(spark: SparkSession, root, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with the table's declared schema.

    ``root`` may also be a mapping from table name to a DataFrame or a folder
    path; a mapping lacking the table falls back to its ``"root"`` entry.  Jobs
    that replay part of the data (streaming triggers, restarts) use it to hand
    the batch jobs the rows of just the runs being processed.
    """
    ready(spark)
    schema = TABLES[name]
    if isinstance(root, dict):
        source = root.get(name, None)
        if source is None:
            return read_table(spark, root["root"], name)
        if isinstance(source, DataFrame):
            return source.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        return spark.read.schema(schema).parquet(source)
    return spark.read.schema(schema).parquet(f"{root}/{name}.parquet")


def outcome(status: Column, html: Column) -> Column:
    """usable (2xx with a body, truncated bodies included), blocked (403) or failed."""
    return (
        F.when(status.between(200, 299) & html.isNotNull(), F.lit("usable"))
        .when(status == 403, F.lit("blocked"))
        .otherwise(F.lit("failed"))
    )


def is_usable(status: Column, html: Column) -> Column:
    return status.between(200, 299) & html.isNotNull()


def usable_captures(spark: SparkSession, root: str, kinds, sources=None) -> DataFrame:
    """Usable captures of the given kinds (and sources), without de-duplication.

    Repeated deliveries are identical rows, so jobs extract first and drop the
    copies afterwards on narrow rows keyed by ``capture_id``; that keeps page
    bodies out of every shuffle.  The kind, source and status filters reach the
    Parquet scan.
    """
    df = read_table(spark, root, "captures").where(F.col("kind").isin(list(kinds)))
    if sources is not None:
        df = df.where(F.col("source").isin(list(sources)))
    return df.where(is_usable(F.col("status"), F.col("html")))


def load_captures(spark: SparkSession, root: str) -> DataFrame:
    """All captures, one row per ``capture_id``, labelled usable, blocked or failed.

    Copies are found by their place in the files, so that only ids are shuffled, and page bodies only
    where the repeated captures are too many to broadcast.  Late rows are kept: arrival time never
    decides what a run contains.
    """
    captures = read_table(spark, root, "captures")
    placed = captures.withColumn("_place", F.struct("_metadata.file_path", "_metadata.row_index"))
    repeated = placed.groupBy("capture_id").agg(F.count("*").alias("_n"), F.min("_place").alias("_first")).where("_n > 1").drop("_n")
    kept = placed.join(repeated, "capture_id", "left").where("_first is null or _place = _first")
    return kept.select(*captures.columns, outcome(F.col("status"), F.col("html")).alias("outcome"))
