"""Readers for snapshot tables, saved API pages, module files and inventory documents."""
