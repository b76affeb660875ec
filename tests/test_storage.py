"""Tables that jobs write on the way: which stay and which are removed."""

import os

import pytest

from dockwise.storage import checkpoint_root, keep_last_table, write_table


def folders(spark):
    root = checkpoint_root(spark).removeprefix("file:")
    return {name.rsplit("-", 1)[0] for name in os.listdir(root) if name.startswith("kept-or-not")}


def test_only_results_stay(spark):
    write_table(spark.range(1), "kept-or-not-before")
    with keep_last_table(spark):
        for step in ("one", "two"):
            with keep_last_table(spark):
                rows = write_table(spark.range(2), f"kept-or-not-inside-{step}")
                rows = write_table(rows, f"kept-or-not-{step}")
            assert f"kept-or-not-{step}" in folders(spark) and f"kept-or-not-inside-{step}" not in folders(spark)
    assert folders(spark) == {"kept-or-not-before", "kept-or-not-two"}
    assert rows.count() == 2
    with pytest.raises(ZeroDivisionError), keep_last_table(spark):
        write_table(spark.range(1), "kept-or-not-failed")
        1 / 0
    with keep_last_table(spark):
        pass
    assert folders(spark) == {"kept-or-not-before", "kept-or-not-two"}
