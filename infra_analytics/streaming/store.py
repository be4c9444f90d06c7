"""Tables that grow by one folder per micro-batch.

A batch's rows are written under ``batch_id=N`` and never changed by later
batches; readers pick the preferred row of each key. A batch replayed after a
failure replaces only its own folder, so each row counts once and a job that
dies while writing loses nothing stored before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch's rows under its own folder of the table at ``path``."""
    rows.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all batches; an error before the first one."""
    return spark.read.parquet(path).drop("batch_id")
