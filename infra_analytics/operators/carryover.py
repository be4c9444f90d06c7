"""Variables that a migrated workspace takes over as files, and those that must be entered again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from infra_analytics.operators.snapshots import distinct_variables

# Names that a variable file, and a shell, accept.
FILE_NAME = r"\A[\p{L}_][\p{L}\p{Nd}_-]*\z"
SHELL_NAME = r"\A[A-Za-z_][A-Za-z0-9_]*\z"

# What a quoted string of a variable file writes in another way, in the order of replacement.
ESCAPES = [("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t"), ("${", "$${"), ("%{", "%%{")]


def _quoted(value: Column) -> Column:
    for plain, escaped in ESCAPES:
        value = F.replace(value, F.lit(plain), F.lit(escaped))
    return F.concat(F.lit('"'), value, F.lit('"'))


def variable_lines(variables: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Each variable of a known workspace with its line in a variable file, or why it has none.

    ``status`` is ``replaced`` (a later variable has its name), ``sensitive``, ``no_value``, ``bad_name`` or
    ``carried``. Only carried variables have a ``line``. Lines of category ``env`` are shell exports.
    """
    v = distinct_variables(variables, ["org", "workspace_id", "page_no", "pos", "key", "value", "category", "sensitive", "hcl"])
    known = workspaces.select("org", F.col("id").alias("workspace_id")).distinct()
    later = Window.partitionBy("org", "workspace_id", "category", "key").orderBy(F.desc("page_no"), F.desc("pos"), F.desc("var_id"))
    hcl, env = F.coalesce("hcl", F.lit(False)), F.col("category") == "env"
    status = (F.when(F.row_number().over(later) > 1, "replaced")
              .when(F.col("sensitive"), "sensitive")
              .when(F.col("value").isNull() | (hcl & F.col("value").rlike(r"(?U)\A\s*\z")), "no_value")
              .when(~F.when(env, F.col("key").rlike(SHELL_NAME)).otherwise(F.col("key").rlike(FILE_NAME)), "bad_name")
              .otherwise("carried"))
    exported = F.concat(F.lit("export "), "key", F.lit("='"), F.replace("value", F.lit("'"), F.lit("'\\''")), F.lit("'"))
    assigned = F.concat("key", F.lit(" = "), F.when(hcl, F.col("value")).otherwise(_quoted(F.col("value"))))
    return (v.join(known, ["org", "workspace_id"], "left_semi").withColumn("status", status)
            .withColumn("line", F.when(F.col("status") == "carried", F.when(env, exported).otherwise(assigned)))
            .select("var_id", "org", "workspace_id", "category", "key", "status", "line", "page_no", "pos"))
