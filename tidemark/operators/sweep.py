"""Dead-link sweep over the sharded catalog: batches after a cursor, dead keys, purges.

Keys are ordered by ``(shard, id)`` with ``id`` compared as text.  A batch is
the next ``n`` keys after the cursor in that order, wrapping to the start and
never repeating a key; the saved cursor becomes the batch's last key, or is
cleared after a short batch.  Batches are distributed top-k queries
(``orderBy(...).limit(n)`` plans as ``TakeOrderedAndProject``), never a sort of
the whole catalog into one task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_SIZE = 100


def indexed_links(catalog_index: DataFrame, catalog: DataFrame) -> DataFrame:
    """Records that are members of the score index: (shard, id, link)."""
    score = catalog_index.where(F.col("index_name") == "score").select("shard", "id")
    return score.join(catalog.select("shard", "id", "link"), ["shard", "id"])


def cyclic_head(keys: DataFrame, cursor: tuple | None, n: int) -> DataFrame:
    """The first ``n`` keys in cyclic order after ``cursor`` (a (shard, id) pair or None), ``seq`` from 1.

    Keys after the cursor come first, then keys from the start up to and
    including the cursor.  The cursor is a single saved value, so it enters the
    plan as literals and the comparison reaches the scan.
    """
    if cursor is None:
        wrap = F.lit(False)
    else:
        key = F.struct(F.col("shard"), F.col("id"))
        wrap = key <= F.struct(F.lit(cursor[0]).cast("int").alias("shard"), F.lit(cursor[1]).alias("id"))
    top = keys.withColumn("_wrap", wrap).orderBy("_wrap", "shard", "id").limit(n)
    return top.withColumn("seq", F.row_number().over(Window.orderBy("_wrap", "shard", "id"))).drop("_wrap")


def cursor_value(marks: DataFrame) -> tuple | None:
    """The newest saved cursor (shard, id) of the sweep state, or None when there is none or it is cleared."""
    row = marks.orderBy(F.col("run_id").desc()).select("shard", "id").limit(1).collect()
    if not row or (row[0]["shard"] is None and row[0]["id"] is None):
        return None
    return (row[0]["shard"], row[0]["id"])


FOLD_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("seq", T.IntegerType()), T.StructField("shard", T.IntegerType()),
    T.StructField("id", T.StringType()), T.StructField("link", T.StringType()),
])


def fold_sweeps(pdf: pd.DataFrame, n: int) -> pd.DataFrame:
    """Replay sweep runs in order over candidate keys.

    Input rows: 'key' (shard, id, link) candidates, 'cursor' (the start
    cursor; NULL members for none), 'run' (one per run id) and 'dead' (run_id,
    shard, id) pairs.  Output rows: 'batch' (seq, key), 'cursor' (the cursor
    saved by the run; NULL members after a short batch) and 'purge' (key).
    """
    keys = sorted(
        {(int(r.shard), r.id): r.link for r in pdf[pdf["kind"] == "key"].itertuples()}.items()
    )
    start = pdf[pdf["kind"] == "cursor"]
    cursor = None
    if len(start) and not pd.isna(start["shard"].iloc[0]):
        cursor = (int(start["shard"].iloc[0]), start["id"].iloc[0])
    dead: dict[str, set] = {}
    for r in pdf[pdf["kind"] == "dead"].itertuples():
        dead.setdefault(r.run_id, set()).add((int(r.shard), r.id))
    purged: set = set()
    out = []
    for rid in sorted(pdf[pdf["kind"] == "run"]["run_id"].unique()):
        live = [(k, link) for k, link in keys if k not in purged]
        after = [x for x in live if cursor is None or x[0] > cursor]
        before = [x for x in live if cursor is not None and x[0] <= cursor]
        batch = (after + before)[:n]
        for i, (k, link) in enumerate(batch):
            out.append((rid, "batch", i + 1, k[0], k[1], link))
        cursor = batch[-1][0] if len(batch) == n else None
        out.append((rid, "cursor", None, None if cursor is None else cursor[0], None if cursor is None else cursor[1], None))
        for k, link in batch:
            if k in dead.get(rid, ()):
                purged.add(k)
                out.append((rid, "purge", None, k[0], k[1], link))
    return pd.DataFrame(out, columns=[f.name for f in FOLD_SCHEMA.fields])


def purge(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of a catalog table whose (shard, id) is not a purged key; the same id in another shard stays."""
    return table.join(keys.select("shard", "id").distinct(), ["shard", "id"], "left_anti")


def dead_by_shard(keys: DataFrame) -> DataFrame:
    """Dead ids per run and shard with a comma-joined sorted report."""
    return keys.groupBy("run_id", "shard").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_join(F.sort_array(F.collect_set("id")), ", ").alias("ids"),
    )
