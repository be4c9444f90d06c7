"""Column expressions shared by the operators; all are Spark built-ins."""

from infra_analytics.functions.columns import (
    SECRET_NAME_PATTERNS, cap_version, classify_vcs_host, normalise_label,
    secret_like, state_key, version_status,
)

__all__ = [
    "SECRET_NAME_PATTERNS", "cap_version", "classify_vcs_host", "normalise_label",
    "secret_like", "state_key", "version_status",
]
