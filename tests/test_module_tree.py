"""Module files read from a folder tree feed the declaration scan."""

import os
import tempfile

import pytest
from infra_analytics.sources.module_tree import folder_declarations


def test_underscored_files_count_and_unreadable_ones_are_errors(spark, tmp_path):
    module = tmp_path / "_net"
    (module / "sub").mkdir(parents=True)
    (module / "_variables.tf").write_text('variable "cidr" {}\n')
    (module / "main.tf").write_text('variable "cidr" {}\nvariable "name" {}\n')
    (module / ".hidden.tf").write_text('variable "hidden" {}\n')
    (module / "sub" / "_x.tf").write_text('variable "nested" {}\n')
    got = {(r.module_id, r.name, tuple(r.files)) for r in folder_declarations(spark, str(tmp_path)).collect()}
    assert got == {("_net", "cidr", ("_variables.tf", "main.tf")), ("_net", "name", ("main.tf",))}
    (module / "lost.tf").symlink_to(tmp_path / "nowhere")
    with pytest.raises(Exception, match="lost.tf"):
        folder_declarations(spark, str(tmp_path)).collect()
