"""Session-level helpers: where jobs write, how lineage is cut, size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

# Largest size that a side may have to be shipped whole to every task.
MAX_BROADCAST_BYTES = 256 << 20


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir``; jobs never fall back to a
    machine-local folder because executors on other hosts could not see it.
    """
    conf_value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_value:
        try:
            conf_value = spark.conf.get("spark.checkpoint.dir")
        except Exception:  # the key is unknown to this session
            conf_value = None
    if not conf_value:
        # Set at runtime through SparkContext.setCheckpointDir.
        conf_value = spark.sparkContext.getCheckpointDir()
    if not conf_value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return conf_value.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/reelrank/{name}-{uuid.uuid4().hex}"


def move_folder(spark: SparkSession, written: str, place: str) -> None:
    """Moves a folder that this run has written to its place; where no row was written, the place is an empty folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(written).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path(written)):
        files.mkdirs(path(place))
        return
    files.mkdirs(path(place).getParent())
    if not files.rename(path(written), path(place)):
        raise OSError(f"{written} could not be moved to {place}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return it.

    Used between iterations so a lost executor recomputes from the last
    checkpoint rather than from the start of the job.
    """
    return df.checkpoint(eager=True)


def dealt_out(df: DataFrame, key: str) -> DataFrame:
    """``df`` dealt by ``key`` to tasks that take much time for few bytes.

    Spark merges tasks with little input, which would leave most cores idle. It
    keeps a count that was asked for, but drops the request if the rows are
    already dealt to the usual number of partitions, hence one more.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) + 1, key)


def _value_bytes(field: StructField) -> Column:
    """Bytes that a column's value takes in memory; array elements are numbers."""
    column = F.col(f"`{field.name}`")
    if isinstance(field.dataType, ArrayType):
        return 24 + 8 * F.coalesce(F.size(column), F.lit(0))
    if isinstance(field.dataType, (StringType, BinaryType)):
        return 16 + F.coalesce(F.octet_length(column), F.lit(0))
    return F.lit(8)


def bounded_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Broadcast hint for ``df`` only after its measured size is shown to be small.

    Larger inputs are returned unchanged, leaving the join to a shuffle.
    """
    size = df.agg(F.sum(sum(map(_value_bytes, df.schema.fields), F.lit(16)))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
