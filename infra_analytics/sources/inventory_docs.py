"""Write inventory documents per organisation and read them back.

An organisation's document is the folder ``org=<org>`` of JSON lines: one line
per project and one per workspace (with its variables nested in listing
order), sorted by kind and id. Keeping a document as lines instead of one
giant JSON value means an organisation of any size is written and read in
parallel and never becomes a single row. Null fields are written as null, and
variable values are kept even when sensitive so that a load returns exactly
what was exported.
"""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from infra_analytics.operators.inventory import attach_projects, attach_variables, classify_vcs
from infra_analytics.operators.snapshots import current_projects, current_workspaces
from infra_analytics.sources.files import read_each

_S = T.StringType()
VARIABLE_TYPE = T.ArrayType(T.StructType([
    T.StructField("key", _S), T.StructField("value", _S), T.StructField("description", _S),
    T.StructField("category", _S), T.StructField("sensitive", T.BooleanType()),
    T.StructField("hcl", T.BooleanType())]))
PROJECT_TYPE = T.StructType([T.StructField("id", _S), T.StructField("name", _S),
                             T.StructField("description", _S)])
WORKSPACE_FIELDS = ["id", "name", "description", "project_id", "project_name", "vcs_repo_type",
                    "repository", "default_branch", "working_directory", "terraform_version",
                    "tag_names", "variables"]
WORKSPACE_TYPE = T.StructType([
    *[T.StructField(c, _S) for c in WORKSPACE_FIELDS[:10]],
    T.StructField("tag_names", T.ArrayType(_S)), T.StructField("variables", VARIABLE_TYPE)])
RECORD_SCHEMA = T.StructType([
    T.StructField("org", _S), T.StructField("kind", _S), T.StructField("id", _S),
    T.StructField("project", PROJECT_TYPE), T.StructField("workspace", WORKSPACE_TYPE)])
DOCUMENT_SCHEMA = T.StructType([*RECORD_SCHEMA.fields, T.StructField("doc_org", _S)])


def inventory_records(projects: DataFrame, workspaces: DataFrame, variables: DataFrame) -> DataFrame:
    """One record per current project and per current workspace of each org."""
    cur_p = current_projects(projects)
    cur_w = current_workspaces(workspaces)
    ws = attach_variables(classify_vcs(attach_projects(cur_w, cur_p)), variables)
    p = cur_p.select("org", F.lit("project").alias("kind"), "id",
                     F.struct("id", "name", "description").alias("project"),
                     F.lit(None).cast(WORKSPACE_TYPE).alias("workspace"))
    w = ws.select("org", F.lit("workspace").alias("kind"), "id",
                  F.lit(None).cast(PROJECT_TYPE).alias("project"),
                  F.struct(*WORKSPACE_FIELDS).cast(WORKSPACE_TYPE).alias("workspace"))
    return p.unionByName(w)


def export_inventory(projects: DataFrame, workspaces: DataFrame, variables: DataFrame,
                     path: str) -> DataFrame:
    """Write one document folder per organisation; return per-org counts written.

    Only the folders of organisations present in the input are replaced, so an
    export of some organisations leaves the others' documents in place.
    """
    spark = projects.sparkSession
    records = inventory_records(projects, workspaces, variables)
    records = records.withColumn("doc_org", F.col("org"))
    (records.repartitionByRange("doc_org", "kind", "id").sortWithinPartitions("doc_org", "kind", "id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("ignoreNullFields", "false")
     .partitionBy("doc_org").json(path))
    # Counted from the written documents, not by running the record joins again;
    # the organisations exported select their folders.
    orgs = (projects.select(F.col("org").alias("doc_org"))
            .unionByName(workspaces.select(F.col("org").alias("doc_org"))).distinct())
    written = spark.read.schema(DOCUMENT_SCHEMA).json(path).join(orgs, "doc_org", "left_semi")
    return counts_of(written.drop("doc_org"))


def counts_of(records: DataFrame) -> DataFrame:
    """Projects, workspaces and variables per organisation in a set of records."""
    return records.groupBy("org").agg(
        F.count_if(F.col("kind") == "project").alias("project_count"),
        F.count_if(F.col("kind") == "workspace").alias("workspace_count"),
        F.sum(F.coalesce(F.size("workspace.variables"), F.lit(0))).cast("bigint").alias("variable_count"))


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        raise FileNotFoundError(f"inventory documents not found: {path}")
    return spark.read.schema(DOCUMENT_SCHEMA).json(path).drop("doc_org")


def load_inventory(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read documents back as (projects, workspaces); a missing path is an error.

    Stored ``project_name`` and ``vcs_repo_type`` are returned as written.
    """
    records = _read_records(spark, path)
    projects = records.filter(F.col("kind") == "project").select("org", "project.*")
    workspaces = records.filter(F.col("kind") == "workspace").select("org", "workspace.*")
    return projects, workspaces


def load_scan_documents(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(projects, workspaces) of scans saved as one JSON object each; ``documents`` holds (org, path).

    A document is ``{"projects": [...], "workspaces": [...]}`` and doesn't name its organisation. Stored
    labels are returned as written, never recomputed; absent fields are null and an absent member has no
    rows. A missing file, a text that is no JSON object and an id that occurs twice among a document's
    workspaces are errors. A document is read in one piece, so it must be smaller than 2 GB; larger
    organisations are exported as lines (:func:`export_inventory`).
    """
    both = T.StructType([T.StructField("projects", T.ArrayType(PROJECT_TYPE)), T.StructField("workspaces", T.ArrayType(WORKSPACE_TYPE))])
    text = F.decode("content", "UTF-8")
    read = read_each(documents.select("org", "path"), "path").select(
        "org", "path", F.when(text.rlike(r"^\s*\{"), F.from_json(text, both, {"mode": "FAILFAST"})).alias("document"), text.rlike(r"\}\s*\z").alias("closed"))
    foreign = F.col("document").isNull() | ~F.col("closed")

    def fail(what: str) -> Column:
        return F.raise_error(F.concat(F.lit(f"{what}: "), F.col("path")))

    ids = F.filter(F.transform("document.workspaces", lambda w: w["id"]), lambda i: i.isNotNull())
    workspaces = (F.when(foreign, fail("not an inventory document"))
                  .when(F.size(F.array_distinct(ids)) < F.size(ids), fail("a workspace id occurs twice"))
                  .otherwise(F.col("document.workspaces")))
    projects = F.when(foreign, fail("not an inventory document")).otherwise(F.col("document.projects"))
    return tuple(read.select("org", F.explode(part).alias("x")).select("org", "x.*") for part in (projects, workspaces))


def load_scan_document(spark: SparkSession, path: str, org: str) -> tuple[DataFrame, DataFrame]:
    """(projects, workspaces) of one organisation's scan document; see :func:`load_scan_documents`."""
    store, place = fs.FileSystem.from_uri(path)
    if store.get_file_info(place).type == fs.FileType.NotFound:
        raise FileNotFoundError(f"inventory document not found: {path}")
    return load_scan_documents(spark.createDataFrame([(org, path)], "org string, path string"))
