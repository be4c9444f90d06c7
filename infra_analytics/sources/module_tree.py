"""Read module source files from a folder tree into (module_id, path, content) rows.

A module is identified by the first ``module_depth`` folder names under ``root`` (for
``modules/<team>/<name>`` that is 3); ``path`` is the file's path inside its module. Names that start
with ``_`` or ``.`` are files like any other. A file that can't be read is an error.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from infra_analytics.operators.variables import declaration_lines, files_by_name
from infra_analytics.sources.files import entries, list_each

FILES = "module_id string, path string, content string"


def read_module_files(spark: SparkSession, root: str, module_depth: int = 1, sources_only: bool = False) -> DataFrame:
    """Every file of every module folder as one row; bytes that aren't UTF-8 are replaced.

    With ``sources_only``, only the ``.tf`` files directly in a module's folder are opened, those
    whose names start with a dot excepted: a module declares its variables there and nowhere else.
    """
    if module_depth < 1:
        raise ValueError("module_depth must be at least 1")

    def is_source(name: str) -> bool:
        return name.endswith(".tf") and not name.startswith(".")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder, module in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, base = fs.FileSystem.from_uri(folder)
                inside = f"{base.rstrip('/')}/{module}/"
                for found in entries(store, inside.rstrip("/"), recursive=not sources_only):
                    if found.type == fs.FileType.Directory or (sources_only and not is_source(found.base_name)):
                        continue
                    with store.open_input_file(found.path) as file:
                        content = file.read().decode("utf-8", "replace")
                    yield pa.record_batch([pa.array([x], pa.string()) for x in (module, found.path.removeprefix(inside), content)],
                                          names=["module_id", "path", "content"])

    modules = list_each(spark.createDataFrame([(root,)], "folder string"), module_depth)
    return modules.mapInArrow(read, FILES)


def folder_declarations(spark: SparkSession, root: str, module_depth: int = 1) -> DataFrame:
    """(module_id, name, files): the variables that module folders declare, with the files declaring them."""
    return files_by_name(declaration_lines(read_module_files(spark, root, module_depth, sources_only=True)))
