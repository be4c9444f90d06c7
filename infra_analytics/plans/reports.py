"""Queries over a folder of snapshot tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs with
their schemas and returns a lazy DataFrame. They are the library's entry points
for analysts; the heavier multi-table jobs that also write tables live in
:mod:`infra_analytics.plans.jobs`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from infra_analytics.operators import cleanup as C
from infra_analytics.operators import inventory as I
from infra_analytics.operators import migration as M
from infra_analytics.operators import rule_checks as RC
from infra_analytics.operators import states as S
from infra_analytics.operators import variables as V
from infra_analytics.session import apply_session_conf
from infra_analytics.sources import api_pages as A
from infra_analytics.sources.tables import Tables


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    apply_session_conf(spark)
    return Tables(spark, tables_dir)


# ---------------------------------------------------------------- saved API pages

def scan_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project items of the saved project pages, one row per item with its page position."""
    return A.scan_projects(_t(spark, tables_dir).api_responses)


def scan_workspaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workspace items of the saved workspace pages with repository, version and tags."""
    return A.scan_workspaces(_t(spark, tables_dir).api_responses)


def scan_variables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variable items of every saved variable page, in listing order."""
    return A.scan_variables(_t(spark, tables_dir).api_responses)


def scan_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enabled regions of each account from the saved region listings."""
    return A.scan_regions(_t(spark, tables_dir).api_responses)


def scan_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event rules per account and region from the saved rule pages."""
    return A.scan_rules(_t(spark, tables_dir).api_responses)


def scan_rule_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets of each event rule from the saved target listings."""
    return A.scan_rule_targets(_t(spark, tables_dir).api_responses)


def scan_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Managed policies with name, requested scope and path."""
    return A.scan_policies(_t(spark, tables_dir).api_responses)


def scan_policy_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of each policy and whether each is the default."""
    return A.scan_policy_versions(_t(spark, tables_dir).api_responses)


def scan_attachments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role, user and group attachments of policies seen from either side."""
    return A.scan_attachments(_t(spark, tables_dir).api_responses)


def scan_inline_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inline policy names of each role."""
    return A.scan_inline_policies(_t(spark, tables_dir).api_responses)


def scan_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roles of each account that have a saved attachment or inline-policy listing."""
    return A.scan_roles(_t(spark, tables_dir).api_responses)


def scan_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved pages and items that cannot be scanned, with the reason."""
    return A.scan_rejects(_t(spark, tables_dir).api_responses)


def page_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each saved request, the response that counts and how often it was fetched."""
    return A.page_dedup(_t(spark, tables_dir).api_responses)


def page_sequence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paginated listings with missing page numbers."""
    return A.page_sequence_gaps(_t(spark, tables_dir).api_responses)


# ---------------------------------------------------------------- inventory

def classify_vcs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code host label of each current workspace."""
    return M.classify_vcs_current(_t(spark, tables_dir).tf_workspaces)


def attach_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project name of each current workspace, default-project when the link finds nothing."""
    t = _t(spark, tables_dir)
    from infra_analytics.operators.snapshots import current_projects, current_workspaces
    out = I.attach_projects(current_workspaces(t.tf_workspaces), current_projects(t.tf_projects))
    return out.select("org", "id", "project_id", "project_name")


def attach_variables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current workspace with its variables nested in listing order."""
    t = _t(spark, tables_dir)
    from infra_analytics.operators.snapshots import current_workspaces
    cur = current_workspaces(t.tf_workspaces).select("org", "id")
    return I.attach_variables(cur, t.ws_variables).select("org", "id", "variables")


def variable_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variable and sensitive counts and ordered keys per workspace, never values."""
    t = _t(spark, tables_dir)
    return I.variable_summary(t.tf_workspaces, t.ws_variables)


def inventory_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects and workspaces per organisation."""
    t = _t(spark, tables_dir)
    return I.inventory_counts(t.tf_projects, t.tf_workspaces)


def orphan_workspaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workspaces whose project link is missing or unknown, with the reason."""
    t = _t(spark, tables_dir)
    return I.orphan_workspaces(t.tf_workspaces, t.tf_projects)


def tag_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workspaces per organisation and tag, ignoring case and padding."""
    return I.tag_usage(_t(spark, tables_dir).tf_workspaces)


def vcs_host_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workspaces per organisation and code host."""
    return I.vcs_host_counts(_t(spark, tables_dir).tf_workspaces)


def workspace_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot history of each workspace and how often its version changed."""
    return I.workspace_history(_t(spark, tables_dir).tf_workspaces)


def project_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects listed under several names, with the name that counts."""
    return I.project_renames(_t(spark, tables_dir).tf_projects)


def project_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that two or more projects of an organisation share."""
    return I.project_name_collisions(_t(spark, tables_dir).tf_projects)


def variable_key_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How widely each variable key is used and how often it is sensitive."""
    return I.variable_key_spread(_t(spark, tables_dir).ws_variables)


def secret_like_unflagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variables whose key looks secret but which are not marked sensitive."""
    return I.secret_like_unflagged(_t(spark, tables_dir).ws_variables)


def shared_plain_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-sensitive values set identically in two or more workspaces (by hash, never the value)."""
    return I.shared_plain_values(_t(spark, tables_dir).ws_variables)


# ---------------------------------------------------------------- migration

def target_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project names on the migration target."""
    return M.target_projects(_t(spark, tables_dir).tf_projects)


def cap_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engine version each workspace runs after migration, capped below 1.6.0."""
    return M.cap_versions(_t(spark, tables_dir).tf_workspaces)


def version_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workspaces per organisation, target version and version status."""
    return M.version_distribution(_t(spark, tables_dir).tf_workspaces)


def state_backends(spark: SparkSession, tables_dir: str, bucket: str = "tf-migrated-state",
                   region: str = "us-west-2", lock_table: str = "terraform-state-lock") -> DataFrame:
    """Remote state backend settings of each workspace after migration."""
    return M.state_backends(_t(spark, tables_dir).tf_workspaces, bucket, region, lock_table)


def backend_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State keys that several workspaces would share in one bucket."""
    return M.backend_key_collisions(_t(spark, tables_dir).tf_workspaces)


def variable_checklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variables an operator must re-enter after migration, without values."""
    t = _t(spark, tables_dir)
    return M.variable_checklist(t.ws_variables, t.tf_workspaces)


def redaction_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workspaces whose state must be redacted, with their project."""
    return M.redaction_worklist(_t(spark, tables_dir).tf_workspaces)


def target_workspaces(spark: SparkSession, tables_dir: str, vcs_integration_id: str | None = None) -> DataFrame:
    """Migration target of each workspace: project by name, host, version, tags."""
    t = _t(spark, tables_dir)
    return M.target_workspaces(t.tf_workspaces, t.tf_projects, vcs_integration_id).drop("version_status")


def migration_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workspaces per organisation whose plan is ready versus failed."""
    t = _t(spark, tables_dir)
    return M.migration_tally(M.target_workspaces(t.tf_workspaces, t.tf_projects))


def name_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target names to least source id, exposing names several ids share."""
    t = _t(spark, tables_dir)
    return M.name_index(t.tf_projects, t.tf_workspaces)


def migration_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per organisation, workspaces ready to migrate and why the others are not."""
    t = _t(spark, tables_dir)
    return M.migration_readiness(t.tf_workspaces, t.tf_projects, t.ws_variables, t.state_docs)


# ---------------------------------------------------------------- cleanup

def _plan(t: Tables) -> DataFrame:
    return C.plan_cleanup(t.cloud_regions, t.event_rules, t.iam_roles, t.iam_policies)


def match_rules(spark: SparkSession, tables_dir: str, prefix: str = C.DEFAULT_RULE_PREFIX) -> DataFrame:
    """Event rules to clean up: prefixed names in enabled regions."""
    t = _t(spark, tables_dir)
    return C.match_rules(t.event_rules, t.cloud_regions, prefix)


def stray_region_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prefixed rules in regions not enabled, which the cleanup leaves behind."""
    t = _t(spark, tables_dir)
    return C.stray_region_rules(t.event_rules, t.cloud_regions)


def match_policies(spark: SparkSession, tables_dir: str, prefix: str = C.DEFAULT_POLICY_PREFIX) -> DataFrame:
    """Customer policies to clean up by scope, path and name prefix."""
    return C.match_policies(_t(spark, tables_dir).iam_policies, prefix)


def rule_teardown(spark: SparkSession, tables_dir: str, prefix: str = C.DEFAULT_RULE_PREFIX) -> DataFrame:
    """Target removal and deletion actions for each matched rule."""
    t = _t(spark, tables_dir)
    return C.rule_teardown(C.match_rules(t.event_rules, t.cloud_regions, prefix), t.event_rules)


def role_teardown(spark: SparkSession, tables_dir: str, role_name: str = C.DEFAULT_ROLE_NAME) -> DataFrame:
    """Detach, inline-policy deletion and deletion actions for the named role."""
    t = _t(spark, tables_dir)
    return C.role_teardown(t.iam_roles, t.iam_policies, role_name)


def policy_teardown(spark: SparkSession, tables_dir: str, prefix: str = C.DEFAULT_POLICY_PREFIX) -> DataFrame:
    """Role detaches, old-version deletion and deletion actions for matched policies."""
    t = _t(spark, tables_dir)
    return C.policy_teardown(C.match_policies(t.iam_policies, prefix), t.iam_policies, t.iam_roles)


def cleanup_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned rule deletions per account and region with the account total."""
    t = _t(spark, tables_dir)
    return C.cleanup_summary(C.rule_teardown(C.match_rules(t.event_rules, t.cloud_regions), t.event_rules))


def cleanup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules whose every planned action succeeded, per account and region."""
    t = _t(spark, tables_dir)
    return C.cleanup_report(_plan(t), t.cleanup_outcomes)


def cleanup_outcome_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned actions against recorded outcomes, plus unplanned outcomes."""
    t = _t(spark, tables_dir)
    return C.cleanup_outcome_reconcile(_plan(t), t.cleanup_outcomes)


def account_cleanup_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts ranked by how many cleanup actions they need."""
    return C.account_cleanup_ranking(_plan(_t(spark, tables_dir)))


def rule_target_fanout_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, the five matched rules with the most targets."""
    t = _t(spark, tables_dir)
    return C.rule_target_fanout_top(C.match_rules(t.event_rules, t.cloud_regions), t.event_rules)


def policy_blockers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched policies still held by users or groups."""
    t = _t(spark, tables_dir)
    return C.policy_blockers(C.match_policies(t.iam_policies), t.iam_policies)


def one_sided_attachments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role-policy attachments seen from only one side."""
    t = _t(spark, tables_dir)
    return C.one_sided_attachments(t.iam_roles, t.iam_policies)


def policy_version_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Managed policies at or one below the version limit."""
    return C.policy_version_pressure(_t(spark, tables_dir).iam_policies)


def retry_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and step, actions retried and never successful."""
    return C.retry_rates(_t(spark, tables_dir).cleanup_outcomes)


def cleanup_prefix_preview(spark: SparkSession, tables_dir: str,
                           prefixes: Sequence[str] = (C.DEFAULT_RULE_PREFIX, "nimbra-")) -> DataFrame:
    """What each rule prefix would delete per account."""
    t = _t(spark, tables_dir)
    return C.prefix_preview(t.event_rules, t.cloud_regions, prefixes)


def orphan_rule_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved targets of rules that the latest complete listing no longer holds."""
    return RC.orphan_rule_targets(_t(spark, tables_dir).rule_scans)


# ---------------------------------------------------------------- module variables

def scan_declarations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variable names declared in each module's top-level .tf files."""
    return V.scan_declarations(_t(spark, tables_dir).module_files)


def duplicate_declarations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variables declared more than once in a module."""
    return V.duplicate_declarations(_t(spark, tables_dir).module_files)


def resolve_variables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning binding of each declared variable by source precedence."""
    t = _t(spark, tables_dir)
    return V.resolve_variables(V.scan_declarations(t.module_files), t.var_bindings)


def binding_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winner and overridden sources of variables bound in several sources."""
    t = _t(spark, tables_dir)
    return V.binding_overrides(V.scan_declarations(t.module_files), t.var_bindings)


def unresolved_declarations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared variables that no binding supplies."""
    t = _t(spark, tables_dir)
    return V.unresolved_declarations(V.scan_declarations(t.module_files), t.var_bindings)


def undeclared_bindings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bound names a module never declares, per source."""
    t = _t(spark, tables_dir)
    return V.undeclared_bindings(V.scan_declarations(t.module_files), t.var_bindings)


def invalid_binding_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bindings whose value is not valid JSON, marking the winners."""
    t = _t(spark, tables_dir)
    return V.invalid_binding_values(V.scan_declarations(t.module_files), t.var_bindings)


# ---------------------------------------------------------------- state documents

def state_latest_serial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest state version of each workspace by serial, with counts."""
    return S.state_latest_serial(_t(spark, tables_dir).state_docs)


def late_state_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State versions captured before a version of lower serial."""
    return S.late_state_arrivals(_t(spark, tables_dir).state_docs)


def redact_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaves of every saved state of listed workspaces, secrets masked."""
    t = _t(spark, tables_dir)
    return S.redact_state(t.state_docs, t.tf_workspaces)


def state_secret_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaves and masked leaves of each workspace's latest state."""
    t = _t(spark, tables_dir)
    return S.state_secret_counts(t.state_docs, t.tf_workspaces)


def state_resource_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resource blocks and instances by mode and type in each workspace's latest state."""
    t = _t(spark, tables_dir)
    return S.state_resource_inventory(t.state_docs, t.tf_workspaces)


def state_resource_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resources that each state version added, removed or changed, without their values."""
    return S.state_resource_changes(_t(spark, tables_dir).state_docs)


def migration_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-workspace migration plan (target project, host, capped version, variable counts)."""
    t = _t(spark, tables_dir)
    return M.migration_plan(t.tf_workspaces, t.tf_projects, t.ws_variables)


# ---------------------------------------------------------------- jobs writing tables

def _out(spark: SparkSession, name: str) -> str:
    from infra_analytics.session import scratch_path
    return scratch_path(spark, name)


def inventory_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan organisation pages into tables and return the joined inventory."""
    from infra_analytics.plans import jobs
    return jobs.inventory_scan_job(_t(spark, tables_dir).api_responses, _out(spark, "inventory_scan"))


def migration_plan_job(spark: SparkSession, tables_dir: str, vcs_integration_id: str | None = None) -> DataFrame:
    """Write the migration plan and per-org tally; return the plan."""
    from infra_analytics.plans import jobs
    t = _t(spark, tables_dir)
    return jobs.migration_plan_job(t.tf_workspaces, t.tf_projects, t.ws_variables, _out(spark, "migration_plan"),
                                   vcs_integration_id)


def cleanup_plan_job(spark: SparkSession, tables_dir: str, rule_prefix: str = C.DEFAULT_RULE_PREFIX,
                     role_name: str = C.DEFAULT_ROLE_NAME,
                     policy_prefix: str = C.DEFAULT_POLICY_PREFIX) -> DataFrame:
    """Write the cleanup plan partitioned by account; return it."""
    from infra_analytics.plans import jobs
    t = _t(spark, tables_dir)
    return jobs.cleanup_plan_job(t.cloud_regions, t.event_rules, t.iam_roles, t.iam_policies,
                                 _out(spark, "cleanup_plan"), rule_prefix, role_name, policy_prefix)


def account_cleanup_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan the cleanup straight from saved account pages, leaving alone what they don't show completely."""
    from infra_analytics.plans import jobs
    return jobs.account_cleanup_scan_job(_t(spark, tables_dir).api_responses, _out(spark, "account_cleanup_scan"))


def variable_resolution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one resolved-variables JSON object per module; return it."""
    from infra_analytics.plans import jobs
    t = _t(spark, tables_dir)
    return jobs.variable_resolution_job(t.module_files, t.var_bindings, _out(spark, "variable_resolution"))


def state_redaction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write masked leaves of each workspace's latest state; return them."""
    from infra_analytics.plans import jobs
    t = _t(spark, tables_dir)
    return jobs.state_redaction_job(t.state_docs, t.tf_workspaces, _out(spark, "state_redaction"))


def state_handover_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each workspace's latest state under its key in the new backend; return what became of each."""
    from infra_analytics.plans import jobs
    t = _t(spark, tables_dir)
    return jobs.state_handover_job(t.state_docs, t.tf_workspaces, _out(spark, "state_handover"))


def cleanup_verification_job(spark: SparkSession, tables_dir: str, rule_prefix: str = C.DEFAULT_RULE_PREFIX) -> DataFrame:
    """Check recorded rule deletions against later scans and write the next worklist."""
    from infra_analytics.plans import jobs
    t = _t(spark, tables_dir)
    return jobs.cleanup_verification_job(t.cleanup_outcomes, t.rule_scans, _out(spark, "cleanup_verification"), rule_prefix)


def variable_carryover_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the variable files that workspaces need after migration; return every variable's line or why it has none."""
    from infra_analytics.plans import jobs
    t = _t(spark, tables_dir)
    return jobs.variable_carryover_job(t.ws_variables, t.tf_workspaces, _out(spark, "variable_carryover"))


def cleanup_bystander_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roles that stay but lose policies in the cleanup."""
    t = _t(spark, tables_dir)
    return C.bystander_roles(C.match_policies(t.iam_policies), t.iam_policies, t.iam_roles)


def binding_type_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variables whose winning value doesn't fit the type that their module declares."""
    t = _t(spark, tables_dir)
    return V.binding_type_conflicts(t.module_files, t.var_bindings)


def refetch_worklist_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests still to be made before the saved scans are complete."""
    from infra_analytics.plans import jobs
    return jobs.refetch_worklist_job(_t(spark, tables_dir).api_responses, _out(spark, "refetch"))


# ---------------------------------------------------------------- inventory documents

def inventory_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export one inventory document per org; returns the counts written."""
    from infra_analytics.sources.inventory_docs import export_inventory
    t = _t(spark, tables_dir)
    return export_inventory(t.tf_projects, t.tf_workspaces, t.ws_variables, _out(spark, "inventory_docs"))


def inventory_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the tables' inventory and load the documents back as flat workspaces."""
    from infra_analytics.sources.inventory_docs import export_inventory, load_inventory
    t = _t(spark, tables_dir)
    path = _out(spark, "inventory_docs")
    export_inventory(t.tf_projects, t.tf_workspaces, t.ws_variables, path)
    _, workspaces = load_inventory(spark, path)
    return workspaces


# ---------------------------------------------------------------- sketches, graphs, models

def approx_distinct_variable_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct variable values per organisation."""
    from infra_analytics.operators.sketches import approx_distinct_values
    return approx_distinct_values(_t(spark, tables_dir).ws_variables)


def approx_variable_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of variables per workspace."""
    from infra_analytics.operators.sketches import approx_variable_count_quantiles as q
    t = _t(spark, tables_dir)
    return q(t.tf_workspaces, t.ws_variables)


def policy_role_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of each account's role-policy attachment graph."""
    from infra_analytics.operators.graph import policy_role_components as g
    t = _t(spark, tables_dir)
    return g(t.iam_roles, t.iam_policies)


def sensitive_key_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each unflagged variable holds a secret."""
    from infra_analytics.operators.classifier import sensitive_key_classifier as c
    return c(_t(spark, tables_dir).ws_variables)


# ---------------------------------------------------------------- incremental jobs

def page_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the saved responses into the workspace-pages table and read its items."""
    from infra_analytics.streaming import jobs as J
    _t(spark, tables_dir)
    out = _out(spark, "page_stream_ingest")
    J.ingest_workspace_pages(spark, f"{tables_dir}/api_responses.parquet*", out)
    return J.ingested_workspaces(spark, out)


def state_change_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream saved state versions and keep the newest per workspace."""
    from infra_analytics.streaming import jobs as J
    _t(spark, tables_dir)
    out = _out(spark, "state_change_stream")
    J.track_state_versions(spark, f"{tables_dir}/state_docs.parquet*", out)
    return J.newest_states(spark, out)


def outcome_stream_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream cleanup outcomes and keep each action's final status."""
    from infra_analytics.streaming import jobs as J
    _t(spark, tables_dir)
    out = _out(spark, "outcome_stream")
    J.track_outcomes(spark, f"{tables_dir}/cleanup_outcomes.parquet*", out)
    return J.outcome_status(spark, out)


def daily_cleanup_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream cleanup outcomes and count rule deletions per account and UTC day."""
    from infra_analytics.streaming import jobs as J
    _t(spark, tables_dir)
    out = _out(spark, "daily_deletions")
    J.track_daily_deletions(spark, f"{tables_dir}/cleanup_outcomes.parquet*", out)
    return J.daily_deletions(spark, out)


def workspace_snapshot_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the workspace snapshots and keep each workspace's newest one."""
    from infra_analytics.streaming import jobs as J
    _t(spark, tables_dir)
    out = _out(spark, "current_workspaces")
    J.track_workspace_snapshots(spark, f"{tables_dir}/tf_workspaces.parquet*", out)
    return J.current_workspace_table(spark, out)
