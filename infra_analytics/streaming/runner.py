"""Run a foreachBatch sink over a file stream until the input present now is consumed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, source: str, schema: StructType, file_glob: str | None = None,
                max_files_per_trigger: int | None = None, recursive: bool = False) -> DataFrame:
    """A Parquet file stream over ``source`` (a folder), optionally one file name pattern.

    With ``recursive`` files in sub-folders are read too (landing folders per day or slice).
    """
    reader = spark.readStream.schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_available(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str | None = None) -> None:
    """Process everything available now, in micro-batches, then stop.

    Progress is kept at ``checkpoint``: a later call resumes after the last
    committed batch and reads only files added since.
    """
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
