"""Dense 1-based positions of rows in a global order, computed without a single-task window.

Rows are range-partitioned on the order and sorted within each partition.  A small table of
per-partition counts then gives the offset of each partition.  The sorted rows are checkpointed
first, so the counts and the offsets describe exactly the rows that get numbered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id: the partition is above these bits, the row's place in it (from 0) within them.
PLACE_BITS = 33


def global_positions(df: DataFrame, order: list[str], partitions: int, name: str = "position") -> DataFrame:
    """``df`` with each row's position when all rows are sorted by ``order``."""
    ranged = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    local = ranged.withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_row", PLACE_BITS)).checkpoint()
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    place = F.col("_row").bitwiseAND(2**PLACE_BITS - 1) + 1
    return local.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_off") + place).drop("_part", "_row", "_off")
