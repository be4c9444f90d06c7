"""Spark analytics over exported infrastructure inventories.

The package reads saved snapshots of Terraform-style organisations (projects,
workspaces, variables, state versions), cloud accounts (regions, event rules,
IAM policies and roles, cleanup outcomes) and module source files, and turns them
into migration plans, cleanup plans, resolved variable documents and audits.
Every operator is a function from DataFrames to DataFrames built from Spark's
own expressions, so Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
