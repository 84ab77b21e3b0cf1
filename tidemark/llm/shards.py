"""Contiguous shards of near-equal size, from global prefix sums of document sizes.

Rows are dealt into ranges of their order, each range is summed, and the sums of the ranges before it
give every row its place in the whole.  Cutting that line of bytes at equal distances gives the
shards.  Only sizes and ids are dealt; texts move once, when shards are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored


def text_size(text: str) -> Column:
    """UTF-8 bytes of a text and one for its end; a null text has no bytes."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def assign_shards(sizes: DataFrame, shards: int) -> DataFrame:
    """``sizes`` with the columns shard (from 0) and slot (from 0 without gaps in each shard).

    ``sizes`` is narrow: ``doc_id``, ``size`` in bytes (at least 1) and any columns to carry along.
    Documents are taken in the order of their ids, null first, and a document goes to the shard in
    which its middle byte lies, so that no shard is off its equal share by more than one document.
    Rows that share an id may be parted.  Shards can stay empty if there are fewer documents than
    shards or one is longer than a share.  Columns named shard and slot are replaced.
    """
    kept = [c for c in sizes.columns if c not in ("shard", "slot")]
    # The row number parts equal ids.  It is written down first: a repeated task would number anew.
    numbered = stored(sizes.select(F.struct(*kept).alias("of"), F.monotonically_increasing_id().alias("row")), "shards")
    order = [F.col("of.doc_id").asc_nulls_first(), F.col("row")]
    ranges = stored(numbered.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "shards")

    # One row for each range: few enough for one window without partitions.
    totals = ranges.groupBy("range").agg(F.sum("of.size").alias("bytes"), F.count("*").alias("rows"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                           F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
                           F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"))

    inside = Window.partitionBy("range").orderBy(*order)
    end = F.col("bytes_before") + F.sum("of.size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    twice_middle = 2 * end - F.col("of.size")
    shard = F.call_function("div", twice_middle * shards, 2 * F.col("all_bytes")).cast("int")
    place = F.col("rows_before") + F.row_number().over(inside) - 1
    placed = stored(ranges.join(F.broadcast(starts), "range").select("of", shard.alias("shard"), place.alias("place")), "shards")
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select("of.*", "shard", (F.col("place") - F.col("first")).alias("slot"))


def write_shards(documents: DataFrame, path: str, shards: int) -> None:
    """Write ``documents`` below ``path``, a new folder, as one folder of Parquet files for each shard.

    All columns are kept, and ``slot`` is added.  Documents lie in the order of their slots within a
    file.  Every shard is dealt to several tasks, so that none has to hold a whole one.
    """
    rows = stored(documents.select(F.struct(*documents.columns).alias("document"), F.monotonically_increasing_id().alias("row")), "shards")
    sizes = rows.select(F.col("document.doc_id").alias("doc_id"), text_size("document.text").alias("size"), "row")
    places = assign_shards(sizes, shards).select("row", "shard", "slot")
    kept = [F.col(f"document.`{c}`").alias(c) for c in documents.columns if c not in ("shard", "slot")]
    placed = rows.join(places, "row").select(*kept, "shard", "slot")
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
