"""Runnable queries and jobs: each reads the snapshot tables from a folder."""
