"""Explicit schemas of the snapshot tables and a reader that applies them.

Every read passes its schema, so no file is sampled for inference and the
Parquet scan can prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "tf_projects": T.StructType([
        T.StructField("id", _S), T.StructField("org", _S), T.StructField("name", _S),
        T.StructField("description", _S), T.StructField("page_no", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
    ]),
    "tf_workspaces": T.StructType([
        T.StructField("id", _S), T.StructField("org", _S), T.StructField("name", _S),
        T.StructField("description", _S), T.StructField("project_id", _S),
        T.StructField("repository", _S), T.StructField("default_branch", _S),
        T.StructField("working_directory", _S), T.StructField("terraform_version", _S),
        T.StructField("tag_names", T.ArrayType(_S)), T.StructField("updated_at", _TS),
    ]),
    "ws_variables": T.StructType([
        T.StructField("var_id", _S), T.StructField("org", _S), T.StructField("workspace_id", _S),
        T.StructField("page_no", T.IntegerType()), T.StructField("pos", T.IntegerType()),
        T.StructField("key", _S), T.StructField("value", _S), T.StructField("description", _S),
        T.StructField("category", _S), T.StructField("sensitive", T.BooleanType()),
        T.StructField("hcl", T.BooleanType()),
    ]),
    "state_docs": T.StructType([
        T.StructField("state_version_id", _S), T.StructField("org", _S),
        T.StructField("workspace_id", _S), T.StructField("serial", T.LongType()),
        T.StructField("lineage", _S), T.StructField("captured_at", _TS), T.StructField("body", _S),
    ]),
    "cloud_regions": T.StructType([
        T.StructField("account_id", _S), T.StructField("region", _S),
        T.StructField("opt_in_status", _S),
    ]),
    "event_rules": T.StructType([
        T.StructField("account_id", _S), T.StructField("region", _S),
        T.StructField("rule_name", _S), T.StructField("state", _S),
        T.StructField("target_ids", T.ArrayType(_S)), T.StructField("listed_at", _TS),
    ]),
    "iam_policies": T.StructType([
        T.StructField("policy_arn", _S), T.StructField("account_id", _S),
        T.StructField("policy_name", _S), T.StructField("scope", _S), T.StructField("path", _S),
        T.StructField("versions", T.ArrayType(T.StructType([
            T.StructField("version_id", _S), T.StructField("is_default", T.BooleanType())]))),
        T.StructField("entities", T.ArrayType(T.StructType([
            T.StructField("entity_type", _S), T.StructField("entity_name", _S)]))),
        T.StructField("listed_at", _TS),
    ]),
    "iam_roles": T.StructType([
        T.StructField("role_id", _S), T.StructField("account_id", _S),
        T.StructField("role_name", _S), T.StructField("attached_policy_arns", T.ArrayType(_S)),
        T.StructField("inline_policy_names", T.ArrayType(_S)), T.StructField("listed_at", _TS),
    ]),
    "cleanup_outcomes": T.StructType([
        T.StructField("account_id", _S), T.StructField("step", T.IntegerType()),
        T.StructField("region", _S), T.StructField("resource", _S),
        T.StructField("succeeded", T.BooleanType()), T.StructField("finished_at", _TS),
    ]),
    "module_files": T.StructType([
        T.StructField("module_id", _S), T.StructField("path", _S), T.StructField("content", _S),
    ]),
    "var_bindings": T.StructType([
        T.StructField("module_id", _S), T.StructField("name", _S), T.StructField("source", _S),
        T.StructField("seq", T.LongType()), T.StructField("value_json", _S),
    ]),
    "api_responses": T.StructType([
        T.StructField("response_id", T.LongType()), T.StructField("scope_id", _S),
        T.StructField("kind", _S), T.StructField("region", _S), T.StructField("parent", _S),
        T.StructField("page_no", T.IntegerType()), T.StructField("fetched_at", _TS),
        T.StructField("body", _S),
    ]),
    "rule_scans": T.StructType([
        T.StructField("page_id", T.LongType()), T.StructField("account_id", _S),
        T.StructField("region", _S), T.StructField("scan_no", T.IntegerType()),
        T.StructField("kind", _S), T.StructField("rule_name", _S), T.StructField("token", _S),
        T.StructField("fetched_at", _TS), T.StructField("body", _S),
    ]),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one snapshot table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, dir).tf_workspaces`` reads that table."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
