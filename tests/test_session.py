"""Job output folders live under the session's checkpoint directory."""

from __future__ import annotations

import os

from keyrank.session import checkpoint_root, new_run_dir


def test_run_folders_are_fresh_and_under_the_checkpoint_dir(spark, scratch):
    root = checkpoint_root(spark)
    assert root.rstrip("/").endswith(os.path.join(scratch, "checkpoints").rstrip("/"))
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first != second
    assert first.startswith(f"{root}/keyrank/job-") and not os.path.exists(first)
