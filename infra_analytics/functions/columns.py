"""Reusable column expressions.

They compile to JVM expressions inside whole-stage code generation; none of
them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code hosts recognised from a repository string, as (substring of the
# lower-cased repository, label). The first matching rule wins.
VCS_HOST_RULES = [
    ("github.com", "github"),
    ("gitlab.", "gitlab"),
    ("bitbucket.org", "bitbucket"),
    ("dev.azure.com", "azure-devops"),
    ("visualstudio.com", "azure-devops"),
]
UNKNOWN_VCS = "unknown"

# Names that mark a value as secret: a key containing any of these words,
# ignoring case, is treated as holding a secret.
SECRET_NAME_PATTERNS = ["password", "secret", "key", "token", "credential"]

# Leading major.minor.patch of a version string.
VERSION_PREFIX = r"^(\d+)\.(\d+)\.(\d+)"


def classify_vcs_host(repository: Column) -> Column:
    """Label a repository string with its code host; null or no match is unknown."""
    lowered = F.lower(repository)
    expr = None
    for needle, label in VCS_HOST_RULES:
        cond = lowered.contains(needle)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.coalesce(expr.otherwise(F.lit(UNKNOWN_VCS)), F.lit(UNKNOWN_VCS))


def _number(digits: Column) -> Column:
    plain = F.regexp_replace(digits, "^0+", "")
    return F.struct(F.length(plain).alias("length"), plain.alias("digits"))


def version_numbers(version: Column) -> Column:
    """``array(major, minor, patch)``, or null when not readable.

    A number is a struct of its length and digits without leading zeros, which orders numbers of any length.
    """
    matched = F.regexp_extract(version, VERSION_PREFIX, 0)
    nums = F.array(*[_number(F.regexp_extract(version, VERSION_PREFIX, i)) for i in (1, 2, 3)])
    return F.when(F.coalesce(matched, F.lit("")) != "", nums)


def _literal_numbers(version: str) -> Column:
    parts = version.split(".")
    if len(parts) != 3 or not all(p.isdigit() for p in parts):
        raise ValueError(f"version must be major.minor.patch: {version!r}")
    return F.array(*[_number(F.lit(p)) for p in parts])


def version_status(version: Column, threshold: str = "1.6.0") -> Column:
    """``capped`` at or above the threshold, ``kept`` below it, ``unparsed`` otherwise."""
    nums = version_numbers(version)
    return (F.when(nums.isNull(), F.lit("unparsed"))
            .when(nums >= _literal_numbers(threshold), F.lit("capped"))
            .otherwise(F.lit("kept")))


def cap_version(version: Column, threshold: str = "1.6.0", cap: str = "1.5.7") -> Column:
    """The version to run after migration: the cap when at or above the threshold."""
    _literal_numbers(cap)
    return F.when(version_status(version, threshold) == "capped", F.lit(cap)).otherwise(version)


def normalise_label(value: Column) -> Column:
    """Trim white space at both ends (Unicode aware) and lower-case."""
    return F.lower(F.regexp_replace(value, r"(?U)^\s+|\s+$", ""))


def secret_like(name: Column, patterns: list[str] | None = None) -> Column:
    """True when the name contains a secret-marking word, ignoring case."""
    pats = patterns or SECRET_NAME_PATTERNS
    lowered = F.lower(name)
    cond = None
    for p in pats:
        c = lowered.contains(p.lower())
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))


def state_key(workspace_name: Column) -> Column:
    """Remote state object key of a workspace: ``workspaces/<name>/terraform.tfstate``."""
    return F.concat(F.lit("workspaces/"), workspace_name, F.lit("/terraform.tfstate"))


def is_json_object(body: Column) -> Column:
    """True when a text is a JSON object; false for any other JSON, a broken text and null."""
    return F.coalesce(body.rlike(r"^[ \t\r\n]*\{") & F.try_parse_json(body).isNotNull(), F.lit(False))
