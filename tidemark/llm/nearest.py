"""Approximate nearest neighbours in a forest of hash-string prefixes.

In each tree a vector has a string of symbols, of which every symbol refines the ones before.
Vectors that share a prefix are a node.  A query starts at its longest matches and ascends in all
trees at once, until the nodes it has reached hold enough vectors; these are then measured.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import map_arrow, stored
from tidemark.llm.quality_rules import hashes

TREES = 10
SYMBOLS = 8
BITS = 3

# Vectors the symbols are fitted on; every vector is indexed.
SAMPLE_ROWS = 8_000

# A query measures about ``BREADTH * n ** 0.75`` of n vectors: for hashes that tell near from far
# as weakly as in isotropic noise, this keeps the share of neighbours found as n grows.
BREADTH = 4.0

# Vectors, and queries, that one task measures at a time.
BLOCK = 4096


class Forest:
    """Symbols fitted on a sample: each tree splits space anew, and each symbol what earlier ones have left."""

    def __init__(self, sample: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.trees = []
        for _ in range(TREES):
            rest, tree = sample[rng.permutation(len(sample))[: -(-len(sample) // 2)]], []
            for _ in range(SYMBOLS):
                anchors = centres(rest, rng)
                rest = rest - anchors[closest(rest, anchors)]
                tree.append(anchors)
            self.trees.append(tree)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """One column per tree, ``BITS`` bits per symbol, the first symbol in the highest bits."""
        strings = np.zeros((len(vectors), len(self.trees)), np.int64)
        for t, tree in enumerate(self.trees):
            rest = vectors.copy()
            for anchors in tree:
                found = closest(rest, anchors)
                rest -= anchors[found]
                strings[:, t] = strings[:, t] << BITS | found
        return strings


def closest(vectors: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    return np.argmin((anchors**2).sum(axis=1) - 2 * vectors @ anchors.T, axis=1)


def centres(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """``2 ** BITS`` centres by k-means, started far apart from each other."""
    found = vectors[rng.integers(len(vectors), size=1)]
    while len(found) < 2**BITS:
        far = np.min([((vectors - x) ** 2).sum(axis=1) for x in found], axis=0) + 1e-300
        found = np.vstack([found, vectors[rng.choice(len(vectors), p=far / far.sum())]])
    for _ in range(10):
        nearest = closest(vectors, found)
        for i in np.unique(nearest):
            found[i] = vectors[nearest == i].mean(axis=0)
    return found


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, name, vector) of the rows that can be measured; equal vectors share a name."""
    def rows(batch: pa.RecordBatch) -> dict[str, object]:
        keep, names, vectors = [], [], []
        for i, values in enumerate(batch.column("embedding").to_pylist()):
            if values and None not in values:
                vector = np.array(values, np.float64) + 0.0  # makes -0.0 and 0.0 equal
                if np.isfinite(vector).all() and vector.any():
                    keep.append(i)
                    names.append(vector.tobytes())
                    vectors.append(vector)
        return {"vec_id": batch.column("vec_id").take(pa.array(keep, pa.int64())), "name": hashes(names) if names else [], "vector": vectors}

    return map_arrow(embeddings.where("vec_id is not null").select("vec_id", "embedding"), rows, "vec_id long, name long, vector array<double>")


def smallest(ids: Column, n: int) -> Column:
    """The first ids of an array."""
    return F.slice(F.array_sort(F.array_distinct(ids)), 1, n)


def nearest_neighbours(embeddings: DataFrame, every: int = 100, k: int = 10, breadth: float = BREADTH) -> DataFrame:
    """(query_id, rank, vec_id, score): up to ``k`` near vectors of each row whose id ``every`` divides.

    ``score`` is the Euclidean distance in double precision; equal distances are ranked by id.  A
    query never finds its own id.  Vectors that are null, zero, or hold a null, infinite or NaN
    component take no part, nor do rows without an id.  Rows that repeat an id and vector are one.
    All vectors must have the same number of components.  Other columns are ignored.
    """
    spark = embeddings.sparkSession
    points = stored(usable_vectors(embeddings), "nearest")
    # Of equal vectors only the first k + 1 ids can ever be returned.  They are picked in two steps,
    # so that one very common vector is not gathered in one task.
    salted = (points.groupBy("name", F.pmod(F.xxhash64("vec_id"), F.lit(512)).alias("salt"))
              .agg(F.first("vector").alias("vector"), smallest(F.collect_list("vec_id"), k + 1).alias("ids")))
    classes = stored(salted.groupBy("name").agg(F.first("vector").alias("vector"), smallest(F.flatten(F.collect_list("ids")), k + 1).alias("ids")), "nearest")
    n = classes.count()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    # Names are chosen first, so that only the chosen vectors leave their partitions.
    order = F.xxhash64("name").alias("order")
    chosen = classes.select("name", order).orderBy("order").limit(SAMPLE_ROWS)
    sample = classes.select("name", "vector").join(F.broadcast(chosen), "name").select("order", "vector").toPandas().sort_values("order")
    forest = Forest(np.stack(sample["vector"]))

    def strings(batch: pa.RecordBatch) -> dict[str, object]:
        vectors = np.array(batch.column("vector").to_pylist(), np.float64)
        return {"name": batch.column("name"), "strings": list(forest.strings(vectors)) if len(vectors) else []}

    hashed = map_arrow(classes.select("name", "vector"), strings, "name long, strings array<long>")
    levels = F.explode(F.array(*[F.lit(x) for x in range(SYMBOLS + 1)])).alias("level")
    prefix = F.expr(f"shiftright(string, {BITS} * ({SYMBOLS} - level))").alias("prefix")
    # At level 0 all trees have the same node, and one of them is enough.
    nodes = stored(hashed.select("name", F.posexplode("strings").alias("tree", "string")).select("name", "tree", "string", levels)
                   .where("level > 0 or tree = 0").select("name", "tree", "level", prefix), "nearest")
    node = ["tree", "level", "prefix"]

    asked = points.where(F.col("vec_id") % every == 0).select("vec_id", "name").distinct()
    sizes = nodes.groupBy(*node).agg(F.count("*").alias("n"))
    reached = nodes.join(asked.select("name").distinct(), "name", "left_semi").join(sizes, node)
    enough = F.col("held") >= min(n, breadth * n**0.75)
    stops = reached.groupBy("name", "level").agg(F.sum("n").alias("held")).where(enough | (F.col("level") == 0)).groupBy("name").agg(F.max("level").alias("level"))
    visits = stored(reached.join(stops, ["name", "level"]), "nearest")

    # A node is measured in blocks of its vectors and of the queries that stop there.
    used = visits.groupBy(*node).agg(F.ceil(F.first("n") / BLOCK).alias("blocks"), F.ceil(F.count("*") / BLOCK).alias("query_blocks"))
    vectors = classes.select("name", "vector", "ids")
    spread = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    block = [*node, "block", "query_block"]
    held = (nodes.join(used, node).join(vectors, "name")
            .select(*node, F.pmod("name", "blocks").alias("block"), spread("query_blocks").alias("query_block"), "vector", "ids"))
    asking = (visits.join(used, node).join(vectors, "name")
              .select(*node, spread("blocks").alias("block"), F.pmod("name", "query_blocks").alias("query_block"), "name", F.col("vector").alias("wanted")))

    def measure(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(candidates):
            matrix, first = np.stack(candidates["vector"]), candidates["ids"].str[0].to_numpy()
            for name, vector in zip(queries["name"], queries["wanted"]):
                distances = np.sqrt(((matrix - vector) ** 2).sum(axis=1))
                near = np.lexsort((first, distances))[: k + 1]
                found += [(name, distances[i], vec_id) for i in near for vec_id in candidates["ids"].iat[i]]
        return pd.DataFrame(found, columns=["name", "score", "vec_id"]).astype({"name": "int64", "score": "float64", "vec_id": "int64"})

    measured = asking.groupBy(*block).cogroup(held.groupBy(*block)).applyInPandas(measure, "name long, score double, vec_id long")
    best = measured.groupBy("name").agg(F.array_sort(F.collect_set(F.struct("score", "vec_id"))).alias("found"))
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (asked.withColumnRenamed("vec_id", "query_id").join(best, "name").select("query_id", F.posexplode(others).alias("at", "x"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "x.vec_id", "x.score"))
