"""Approximate per-organisation statistics with bounded error.

Both use mergeable sketches that Spark aggregates partially on each task
before the shuffle, so an organisation holding a large share of the rows never
funnels its raw values into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from infra_analytics.operators.snapshots import current_workspaces


def approx_distinct_values(variables: DataFrame, log_entries: int = 13) -> DataFrame:
    """Estimated distinct non-null variable values per org, in one pass.

    A theta sketch keeps ``2 ** log_entries`` hashes: smaller counts are exact, larger ones have a
    relative standard error of about 1 %.
    """
    # Distinct counts do not change with repeated rows, so copies are not removed first.
    v = variables.select("org", "value").filter(F.col("value").isNotNull())
    # Sketches skip empty strings; with a sign before it, an empty value counts like any other.
    sketch = F.theta_sketch_agg(F.concat(F.lit("="), "value"), log_entries)
    return v.groupBy("org").agg(F.theta_sketch_estimate(sketch).cast("bigint").alias("distinct_values"))


def variables_per_workspace(workspaces: DataFrame, variables: DataFrame) -> DataFrame:
    """(org, id, n): distinct variables of each current workspace, 0 when it has none."""
    cur = current_workspaces(workspaces).select("org", "id")
    n = (variables.groupBy(F.col("org").alias("_v_org"), F.col("workspace_id"))
         .agg(F.count_distinct("var_id").alias("n")))
    j = cur.join(n, (F.col("org") == F.col("_v_org")) & (F.col("id") == F.col("workspace_id")), "left")
    return j.select("org", "id", F.coalesce("n", F.lit(0).cast("bigint")).alias("n"))


def approx_variable_count_quantiles(workspaces: DataFrame, variables: DataFrame,
                                    accuracy: int = 10000) -> DataFrame:
    """Per org: p50, p90 and p99 of variables per workspace (rank error ~1/accuracy)."""
    n = variables_per_workspace(workspaces, variables)
    q = n.groupBy("org").agg(F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("org", *[F.col("q")[i].cast("bigint").alias(name)
                             for i, name in enumerate(["p50", "p90", "p99"])])
