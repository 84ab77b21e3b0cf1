"""What the training-data operators share: session settings, stored intermediate tables, Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark import session

# Texts can be long: small Arrow batches keep a Python worker's memory bounded.
BATCH_ROWS = 500
BATCH_BYTES = 3_000_000


def prepare(spark: SparkSession) -> SparkSession:
    """The session with the settings the operators rely on."""
    session.ready(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One input table of ``folder``."""
    return prepare(spark).read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the cluster's shared folder and read it back.

    Used where several later steps read one expensive result: a lost executor then
    costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = session.new_job_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded size, so that long texts are worked on a few at a time."""
    for batch in batches:
        if batch.nbytes > BATCH_BYTES and batch.num_rows > 1:
            half = batch.num_rows // 2
            yield from small_batches(iter((batch.slice(0, half), batch.slice(half))))
        else:
            yield batch


def map_arrow(df: DataFrame, rows: Callable[[pa.RecordBatch], dict[str, object]], schema: str) -> DataFrame:
    """Apply ``rows`` to every Arrow batch; it returns the output columns by name."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            columns = rows(batch)
            yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a column as UTF-8; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]
