"""Best-fit packing of documents into training sequences, planned on a histogram of lengths.

Only the number of pieces of each length reaches the driver, at most one row per length.  The
plan assigns places to ranks within a length; pieces then take their place by a join on length
and rank, so neither planning nor placing depends on how many documents there are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import small_batches, stored, utf8

# Distinct words whose ids a worker keeps from batch to batch (about 20 MB), and words encoded at once.
KEPT_WORDS = 100_000
ENCODED_WORDS = 1_000

# Pieces ranked together: ranks within a length are counted in buckets of about this many rows.
BUCKET_ROWS = 2_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordIds:
    """Token ids of each distinct word as little-endian 32-bit integers."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.ids: dict[bytes, bytes] = {}

    def of(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each whole text; its words are encoded independently, white space has no ids."""
        words = [text.split() for text in texts]
        new = list(set(filterfalse(self.ids.__contains__, chain.from_iterable(words))))
        for at in range(0, len(new), ENCODED_WORDS):
            self.encode(new[at : at + ENCODED_WORDS])
        yield from (b"".join(map(self.ids.__getitem__, x)) for x in words)
        if len(self.ids) > KEPT_WORDS:
            self.ids = {x: self.ids[x] for x in set().union(*words)}

    def encode(self, new: list[bytes]) -> None:
        """Encode words in one call, and cut the ids where each word starts."""
        plain = [x.decode() for x in new]
        encoded = self.tokenizer.encode(" ".join(plain), add_special_tokens=False)
        starts = list(accumulate((len(x) + 1 for x in plain), initial=0))
        cuts = 4 * np.searchsorted([start for start, _ in encoded.offsets], starts)
        ids = np.array(encoded.ids, "<u4").tobytes()
        self.ids.update((x, ids[a:b]) for x, a, b in zip(new, cuts.tolist(), cuts[1:].tolist()))


@cache
def word_ids(tokenizer_file: str) -> WordIds:
    """One for each worker, which keeps it for its next tasks."""
    return WordIds(tokenizer_file)


def cut_documents(documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Every document's ids, closed by ``end_id`` and cut into pieces of at most ``capacity`` ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        for batch in small_batches(batches):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), word_ids(tokenizer_file).of(utf8(batch.column("text")))):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = list(zip(*rows)) or [[]] * len(types)
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return documents.select("doc_id", "text").mapInArrow(run, PIECES)


def plan_places(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Returns runs ``(length, first_rank, n, per_sequence, first_sequence, first_offset)``: the
    pieces of that length with ranks from ``first_rank`` on fill consecutive sequences,
    ``per_sequence`` in each.  A length closes or splits one run of open sequences at a time, so
    there are at most a few runs per length, whatever the counts are.
    """
    runs: list[tuple[int, int, int, int, int, int]] = []
    open_runs: dict[int, list[tuple[int, int]]] = {}  # free room -> (first sequence, how many)
    sequences = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = min((r for r in open_runs if r >= length), default=None)
            if room is None:
                room = capacity
                many = -(-left // (capacity // length))
                open_runs[room] = [(sequences, many)]
                sequences += many
            first, many = open_runs[room].pop()
            if not open_runs[room]:
                del open_runs[room]
            fit = room // length
            full = min(many, left // fit)
            rest = left - full * fit if full < many else 0
            placed = full * fit + rest
            runs.append((length, rank, placed, fit, first, capacity - room))
            used = full + (rest > 0)
            for at, n, free in ((first, full, room - fit * length), (first + full, int(rest > 0), room - rest * length), (first + used, many - used, room)):
                if n and free:
                    open_runs.setdefault(free, []).append((at, n))
            rank, left = rank + placed, left - placed
    return runs


def rank_within_length(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0.

    Ranks are counted inside small buckets and shifted by what earlier buckets hold, so that a
    length shared by a large part of all pieces is ranked by many tasks.
    """
    buckets = pieces.count() // BUCKET_ROWS + 1
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (pieces.groupBy("length", "bucket").agg(F.count("*").alias("n"))
              .select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift")))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    return (pieces.withColumn("within", F.row_number().over(within) - 1)
            .join(shifts, ["length", "bucket"])
            .withColumn("rank", F.col("within") + F.col("shift"))
            .drop("bucket", "within", "shift"))


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` ids, using few sequences.

    Returns one row per piece: doc_id, piece (from 0), start (ids of the document before it),
    length, ids_crc32 (of its ids as unsigned little-endian 32-bit integers), sequence_id and
    offset (its place there; places are gapless from 0).  Only documents longer than a sequence
    are cut.  A null or empty text is a piece that holds only ``end_id``.  Rows that share an id,
    or have none, are packed as documents of their own; other columns are ignored.
    """
    spark = documents.sparkSession
    pieces = stored(cut_documents(documents, tokenizer_file, capacity, end_id), "packing")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    schema = "length long, first_rank long, n long, fit long, first_sequence long, first_offset long"
    plan = spark.createDataFrame(plan_places(counts, capacity), schema)
    step = F.col("rank") - F.col("first_rank")
    taken = (F.col("rank") >= F.col("first_rank")) & (step < F.col("n"))
    # The plan has a few rows per length, so it is small whatever the input.
    return (rank_within_length(pieces).join(F.broadcast(plan), "length").where(taken)
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("first_sequence") + F.floor(step / F.col("fit"))).alias("sequence_id"),
                    (F.col("first_offset") + step % F.col("fit") * F.col("length")).alias("offset")))
