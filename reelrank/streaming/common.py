"""Sources and sinks shared by the streaming jobs.

Sources are Parquet file streams. Appends go to Parquet file sinks, whose
commit log makes them exactly-once across restarts from the checkpoint.
Running aggregates use update mode into :func:`upsert_by_batch`: every
micro-batch appends the rows it changed, tagged with its batch id. A replayed
batch appends the same rows again (the state it starts from is the same), and
readers keep one row of the latest batch per key, so replays change nothing
and no file is ever replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelrank.sources.tables import read_if_written


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the Parquet files in ``folder``.

    ``folder`` may be a pattern: ``<table>.parquet*`` reads a table that is
    kept as one file and one that is a folder of part files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def append_to_files(df: DataFrame, out_path: str, checkpoint: str, partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Starts an exactly-once append of ``df`` to Parquet files, consuming all available input."""
    writer = df.writeStream
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return (
        writer.format("parquet")
        .outputMode("append")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def upsert_by_batch(df: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Starts an update-mode query appending each batch's changed rows with its ``batch_id``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(out_path)

    return (
        df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def latest_by_key(spark: SparkSession, out_path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The newest row per key of an :func:`upsert_by_batch` output folder.

    ``max_by(column, batch_id)`` per value column is a hash aggregate, so a
    key updated in many batches is reduced map-side rather than in one task.
    Rows sharing a key and batch id are replays of one batch, hence equal.
    """
    updates = read_if_written(spark, out_path)
    if updates is None:
        return spark.createDataFrame([], schema)
    cols = [c.split(" ")[0] for c in schema.split(", ")]
    values = [c for c in cols if c not in keys]
    latest = updates.groupBy(*keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in values])
    return latest.select(*cols)


def run(*queries: StreamingQuery) -> None:
    """Waits for available-now queries to finish; re-raises a query's failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
