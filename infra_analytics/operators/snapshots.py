"""Pick the current row of each entity out of repeated snapshot listings.

Listings repeat: a workspace appears once per snapshot and a project once per
page it was listed on. The current row is chosen with a ranked window filtered
to the first row; Spark turns that filter into a group limit that is applied
before the shuffle as well as after it, so repeated rows are dropped map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep, for each key, the first row under ``order`` (give descending columns)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def current_workspaces(workspaces: DataFrame) -> DataFrame:
    """One row per (org, id): the snapshot with the latest ``updated_at``."""
    return latest_by(workspaces, ["org", "id"], [F.col("updated_at").desc()])


def current_projects(projects: DataFrame) -> DataFrame:
    """One row per (org, id): the listing with the greatest (page_no, pos)."""
    return latest_by(projects, ["org", "id"], [F.col("page_no").desc(), F.col("pos").desc()])


def without_copies(df: DataFrame, keys: list[str], columns: list[str] | None = None) -> DataFrame:
    """Remove repeated copies (rows equal in ``keys``), keeping only ``columns``.

    Selecting the needed columns first lets the scan skip the others: a
    de-duplication otherwise carries every column through its shuffle.
    """
    if columns is not None:
        df = df.select(*dict.fromkeys([*keys, *columns]))
    return df.dropDuplicates(keys)


def distinct_variables(variables: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Variables with repeated copies removed (rows with one ``var_id`` are copies)."""
    return without_copies(variables, ["var_id"], columns)
