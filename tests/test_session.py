"""Shared job folders come from the session's checkpoint setting."""

from __future__ import annotations

from riverbend.session import checkpoint_root, is_directory, list_names, path_exists, work_dir


def test_work_dirs_are_fresh_folders_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))
    assert is_directory(spark, a) and path_exists(spark, b)
    assert any(n.startswith("job-") for n in list_names(spark, root))
    assert list_names(spark, f"{a}/missing") == []
