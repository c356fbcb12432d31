"""Shared steps on tables: written intermediate results and filters by row."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.session import new_output_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the cluster's shared folder and read back.

    A later loss of executors costs no recomputation, and the optimiser sees
    the table's real size.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(docs: DataFrame) -> Column:
    """64-bit key of a row's id and text; equal rows share it."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose :func:`row_key` is not in the only column of ``keys``."""
    return docs.join(keys, row_key(docs) == keys[keys.columns[0]], "left_anti")


def require(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Only the named columns, so extra ones neither travel nor clash."""
    return df.select(*[df[c] for c in columns])
