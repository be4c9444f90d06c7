"""Flatten saved API response pages into tables.

Each saved response is one row (``scope_id, kind, region, parent, page_no,
fetched_at, body``). A request may have been fetched several times; only its
latest fetch counts. Bodies are parsed once into Spark's VARIANT type, which
keeps the difference between an absent member (SQL null) and an explicit JSON
null (a variant null), so defaults apply only to absent members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from infra_analytics.operators.snapshots import latest_by

REQUEST_KEY = ["scope_id", "kind", "region", "parent", "page_no"]
LISTING_KEY = ["scope_id", "kind", "region", "parent"]

# Column that marks responses already picked.
PICKED = "_picked"

# Workspace engine version assumed when a listing omits it.
DEFAULT_ENGINE_VERSION = "1.5.0"

# Listing kinds whose bodies carry a ``data`` array of items.
DATA_KINDS = ["projects", "workspaces", "variables"]


def winning_responses(responses: DataFrame, kinds: list[str] | None = None) -> DataFrame:
    """The response that counts for each request: latest fetch, ties to the greater id.

    Filtering on ``kind`` happens before the shuffle and reaches the Parquet scan.
    Copies of one response tie on every ordering column, so keeping one row per
    request already drops them; bodies cross only this one shuffle. Pages from
    :func:`picked_responses` have been through this and are only filtered.
    """
    r = responses if kinds is None else responses.filter(F.col("kind").isin(*kinds))
    if PICKED in r.columns:
        return r
    return latest_by(r, REQUEST_KEY, [F.col("fetched_at").desc(), F.col("response_id").desc()])


def picked_responses(responses: DataFrame, kinds: list[str]) -> DataFrame:
    """The winning responses, marked so that several scans can read them without picking again."""
    return winning_responses(responses, kinds).withColumn(PICKED, F.lit(True))


def _parsed(responses: DataFrame, kinds: list[str]) -> DataFrame:
    return winning_responses(responses, kinds).withColumn("_v", F.try_parse_json("body"))


def _get(v: Column, path: str, type_: str = "string") -> Column:
    return F.try_variant_get(v, path, type_)


def _present(v: Column, path: str) -> Column:
    """True when the member exists, even as an explicit JSON null."""
    return F.try_variant_get(v, path, "variant").isNotNull()


def _items(parsed: DataFrame, array_path: str, keep: list[str]) -> DataFrame:
    arr = F.try_variant_get(F.col("_v"), array_path, "array<variant>")
    return parsed.select(*keep, F.posexplode(arr).alias("pos", "item"))


def _data_items(responses: DataFrame, kind: str) -> DataFrame:
    """Items of ``data[]`` of winning, non-error pages of one kind."""
    p = _parsed(responses, [kind]).filter(~_present(F.col("_v"), "$.errors"))
    return _items(p, "$.data", ["response_id", "scope_id", "parent", "page_no", "fetched_at"])


def _defaulted_bool(item: Column, path: str) -> Column:
    return F.when(~_present(item, path), F.lit(False)).otherwise(_get(item, path, "boolean"))


def scan_projects(responses: DataFrame) -> DataFrame:
    """One row per listed project item with an id and a name."""
    it = _data_items(responses, "projects")
    i = F.col("item")
    return (it.select(F.col("scope_id").alias("org"), _get(i, "$.id").alias("id"),
                      _get(i, "$.attributes.name").alias("name"),
                      _get(i, "$.attributes.description").alias("description"),
                      "page_no", F.col("pos").cast("int").alias("pos"))
            .filter(F.col("id").isNotNull() & F.col("name").isNotNull()))


def workspace_item_columns(i: Column) -> list[Column]:
    """Fields of one workspace item of a ``data[]`` array, with absent-member defaults.

    An absent engine version is ``1.5.0`` and absent tags are ``[]``; explicit
    nulls stay null. A missing project link gives a null ``project_id``.
    """
    tv_path = '$.attributes["terraform-version"]'
    tags_path = '$.attributes["tag-names"]'
    return [_get(i, "$.id").alias("id"),
            _get(i, "$.attributes.name").alias("name"),
            _get(i, "$.attributes.description").alias("description"),
            _get(i, "$.relationships.project.data.id").alias("project_id"),
            _get(i, '$.attributes["vcs-repo"].identifier').alias("repository"),
            _get(i, '$.attributes["vcs-repo"].branch').alias("default_branch"),
            _get(i, '$.attributes["vcs-repo"]["working-directory"]').alias("working_directory"),
            F.when(~_present(i, tv_path), F.lit(DEFAULT_ENGINE_VERSION))
            .otherwise(_get(i, tv_path)).alias("terraform_version"),
            F.when(~_present(i, tags_path), F.array().cast("array<string>"))
            .otherwise(_get(i, tags_path, "array<string>")).alias("tag_names")]


def scan_workspaces(responses: DataFrame, with_fetch_time: bool = False) -> DataFrame:
    """One row per listed workspace item with its repository, version and tags."""
    it = _data_items(responses, "workspaces")
    cols = [F.col("scope_id").alias("org"), *workspace_item_columns(F.col("item")),
            "page_no", F.col("pos").cast("int").alias("pos")]
    if with_fetch_time:
        cols.append("fetched_at")
    return it.select(*cols).filter(F.col("id").isNotNull() & F.col("name").isNotNull())


def scan_variables(responses: DataFrame, accepted_only: bool = False) -> DataFrame:
    """Variable items of every saved page of each workspace, in listing order.

    ``sensitive`` and ``hcl`` are false when absent and null when explicitly null.
    Error pages and unparsable pages give no rows; the workspace's other pages count.
    ``accepted_only`` leaves out items without an id, which :func:`scan_rejects` reports.
    """
    it = _data_items(responses, "variables")
    i = F.col("item")
    return (it.filter(_get(i, "$.id").isNotNull() | F.lit(not accepted_only))
            .select(F.col("scope_id").alias("org"), F.col("parent").alias("workspace_id"), "page_no",
                    F.col("pos").cast("int").alias("pos"),
                    _get(i, "$.attributes.key").alias("key"),
                    _get(i, "$.attributes.value").alias("value"),
                    _get(i, "$.attributes.description").alias("description"),
                    _get(i, "$.attributes.category").alias("category"),
                    _defaulted_bool(i, "$.attributes.sensitive").alias("sensitive"),
                    _defaulted_bool(i, "$.attributes.hcl").alias("hcl")))


def scan_regions(responses: DataFrame) -> DataFrame:
    """Enabled regions of each account."""
    it = _items(_parsed(responses, ["regions"]), "$.Regions", ["scope_id"])
    return (it.select(F.col("scope_id").alias("account_id"), _get(F.col("item"), "$.RegionName").alias("region"))
            .filter(F.col("region").isNotNull()).distinct())


def scan_rules(responses: DataFrame) -> DataFrame:
    """Event rules per account and region over all pages; names kept exactly."""
    it = _items(_parsed(responses, ["rules"]), "$.Rules", ["scope_id", "region"])
    return (it.select(F.col("scope_id").alias("account_id"), "region",
                      _get(F.col("item"), "$.Name").alias("rule_name"))
            .filter(F.col("rule_name").isNotNull()).distinct())


def scan_rule_targets(responses: DataFrame) -> DataFrame:
    """Targets of each event rule."""
    it = _items(_parsed(responses, ["targets"]), "$.Targets", ["scope_id", "region", "parent"])
    return (it.select(F.col("scope_id").alias("account_id"), "region", F.col("parent").alias("rule_name"),
                      _get(F.col("item"), "$.Id").alias("target_id"))
            .filter(F.col("target_id").isNotNull()).distinct())


def scan_policies(responses: DataFrame) -> DataFrame:
    """Managed policies with name, requested scope and path (``/`` when absent)."""
    it = _items(_parsed(responses, ["policies"]), "$.Policies", ["scope_id", "parent"])
    i = F.col("item")
    out = it.select(F.col("scope_id").alias("account_id"), _get(i, "$.Arn").alias("policy_arn"),
                    _get(i, "$.PolicyName").alias("policy_name"), F.col("parent").alias("scope"),
                    F.when(~_present(i, "$.Path"), F.lit("/")).otherwise(_get(i, "$.Path")).alias("path"))
    return out.filter(F.col("policy_arn").isNotNull()).dropDuplicates(["account_id", "policy_arn"])


def scan_policy_versions(responses: DataFrame) -> DataFrame:
    """Versions of each policy and whether each is the default."""
    it = _items(_parsed(responses, ["policy_versions"]), "$.Versions", ["scope_id", "parent"])
    i = F.col("item")
    out = it.select(F.col("scope_id").alias("account_id"), F.col("parent").alias("policy_arn"),
                    _get(i, "$.VersionId").alias("version_id"),
                    _get(i, "$.IsDefaultVersion", "boolean").alias("is_default"))
    return out.filter(F.col("version_id").isNotNull()).dropDuplicates(
        ["account_id", "policy_arn", "version_id"])


def scan_attachments(responses: DataFrame) -> DataFrame:
    """Policy attachment edges seen from the role side or the policy side, as one set."""
    p = _parsed(responses, ["role_attachments", "policy_entities"])
    role_side = (_items(p.filter(F.col("kind") == "role_attachments"), "$.AttachedPolicies",
                        ["scope_id", "parent"])
                 .select(F.col("scope_id").alias("account_id"),
                         _get(F.col("item"), "$.PolicyArn").alias("policy_arn"),
                         F.lit("role").alias("entity_type"), F.col("parent").alias("entity_name")))
    ent = p.filter(F.col("kind") == "policy_entities")
    parts = [role_side]
    for array_path, field, etype in [("$.PolicyRoles", "$.RoleName", "role"),
                                     ("$.PolicyUsers", "$.UserName", "user"),
                                     ("$.PolicyGroups", "$.GroupName", "group")]:
        parts.append(_items(ent, array_path, ["scope_id", "parent"]).select(
            F.col("scope_id").alias("account_id"), F.col("parent").alias("policy_arn"),
            F.lit(etype).alias("entity_type"), _get(F.col("item"), field).alias("entity_name")))
    edges = parts[0]
    for part in parts[1:]:
        edges = edges.unionByName(part)
    return edges.filter(F.col("policy_arn").isNotNull() & F.col("entity_name").isNotNull()).distinct()


def scan_inline_policies(responses: DataFrame) -> DataFrame:
    """Inline policy names of each role."""
    it = _items(_parsed(responses, ["role_inline"]), "$.PolicyNames", ["scope_id", "parent"])
    return (it.select(F.col("scope_id").alias("account_id"), F.col("parent").alias("role_name"),
                      F.col("item").try_cast("string").alias("policy_name"))
            .filter(F.col("policy_name").isNotNull()).distinct())


def scan_roles(responses: DataFrame) -> DataFrame:
    """Roles of each account: any role with a saved attachment or inline-policy listing."""
    # Every fetch of a request names the same role, so the newest need not be picked.
    w = responses.filter(F.col("kind").isin("role_attachments", "role_inline"))
    return (w.select(F.col("scope_id").alias("account_id"), F.col("parent").alias("role_name"))
            .filter(F.col("role_name").isNotNull()).distinct())


def scan_event_rules(responses: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(regions, rules, targets) from saved region, rule and target listings."""
    return scan_regions(responses), scan_rules(responses), scan_rule_targets(responses)


def scan_iam(responses: DataFrame) -> dict[str, DataFrame]:
    """Policies, policy versions, attachments, inline policies and roles from saved IAM listings."""
    return {
        "policies": scan_policies(responses),
        "policy_versions": scan_policy_versions(responses),
        "attachments": scan_attachments(responses),
        "inline_policies": scan_inline_policies(responses),
        "roles": scan_roles(responses),
    }


def scan_rejects(responses: DataFrame) -> DataFrame:
    """Winning pages and items that cannot be scanned, with the reason."""
    p = winning_responses(responses).withColumn("_v", F.try_parse_json("body"))
    ref = ["response_id", "scope_id", "kind", "parent", "page_no"]
    v = F.col("_v")
    is_data_kind = F.col("kind").isin(*DATA_KINDS)
    data = F.try_variant_get(v, "$.data", "array<variant>")
    page_reason = (F.when(v.isNull(), F.lit("invalid_json"))
                   .when(is_data_kind & _present(v, "$.errors"), F.lit("error_body"))
                   .when(is_data_kind & data.isNull(), F.lit("missing_array")))
    pages = p.select(*ref, F.lit(None).cast("int").alias("pos"), page_reason.alias("reason")) \
        .filter(F.col("reason").isNotNull())
    ok_pages = p.filter(is_data_kind & v.isNotNull() & ~_present(v, "$.errors") & data.isNotNull())
    items = ok_pages.select(*ref, F.posexplode(data).alias("pos", "item"))
    i = F.col("item")
    item_reason = (F.when(_get(i, "$.id").isNull(), F.lit("missing_id"))
                   .when(F.col("kind").isin("projects", "workspaces")
                         & _get(i, "$.attributes.name").isNull(), F.lit("missing_name")))
    bad_items = items.select(*ref, F.col("pos").cast("int").alias("pos"), item_reason.alias("reason")) \
        .filter(F.col("reason").isNotNull())
    return pages.unionByName(bad_items)


def page_dedup(responses: DataFrame) -> DataFrame:
    """Per request: the response that counts, its fetch time and how often it was fetched.

    Copies change neither the distinct count nor the pick, so only the key,
    id and fetch time are read and no copy removal runs first.
    """
    r = responses.select(*REQUEST_KEY, "response_id", "fetched_at")
    return r.groupBy(*REQUEST_KEY).agg(
        F.max_by(F.struct("response_id", "fetched_at"), F.struct("fetched_at", "response_id")).alias("w"),
        F.count_distinct("response_id").alias("fetches")).select(
        *REQUEST_KEY, F.col("w.response_id").alias("winner_id"), F.col("w.fetched_at").alias("fetched_at"),
        "fetches")


def page_sequence_gaps(responses: DataFrame) -> DataFrame:
    """Listings with page numbers missing between 1 and their greatest page number.

    Page numbers are never gathered into one value, so a listing of any length
    is spread over tasks. Counts come from one grouped aggregate; the least
    missing number is the least ``p + 1`` over page 0 and the present pages
    ``p >= 1`` whose successor is absent, found with an anti-join on
    (listing, page), nulls in the listing key equal.
    """
    pages = responses.select(*LISTING_KEY, "page_no").filter(F.col("page_no").isNotNull()).distinct()
    stats = pages.groupBy(*LISTING_KEY).agg(
        F.count(F.lit(1)).alias("n_pages"), F.max("page_no").alias("max_page"),
        F.count_if(F.col("page_no") >= 1).alias("_in_range"))
    gaps = (stats.withColumn("missing_count", (F.col("max_page").cast("bigint") - F.col("_in_range")))
            .filter(F.col("missing_count") > 0).drop("_in_range"))
    present = pages.select(*[F.col(k).alias(f"_p_{k}") for k in LISTING_KEY], F.col("page_no").alias("_p_page"))
    same_listing = [F.col(k).eqNullSafe(F.col(f"_p_{k}")) for k in LISTING_KEY]
    gap_listings = gaps.select(*[F.col(k).alias(f"_p_{k}") for k in LISTING_KEY])
    starts = (pages.filter(F.col("page_no") >= 1).join(gap_listings, same_listing, "left_semi")
              .unionByName(gaps.select(*LISTING_KEY, F.lit(0).alias("page_no"))))
    open_ends = starts.join(present, [*same_listing, F.col("_p_page") == F.col("page_no") + 1], "left_anti")
    first = open_ends.groupBy(*LISTING_KEY).agg((F.min("page_no") + 1).alias("first_missing"))
    keys = [gaps[k].eqNullSafe(first[k]) for k in LISTING_KEY]
    return gaps.join(first, keys, "left").select(
        *[gaps[k] for k in LISTING_KEY], "n_pages", "max_page", "missing_count",
        first["first_missing"].cast("int").alias("first_missing"))
