"""The live-delta ledger (exclusions and folds), append-only publishing, and run folders.

Messages and names are invented for the tests.
"""

from __future__ import annotations
from plateline.schema import MESSAGE_SCHEMA
from plateline.workspace import checkpoint_root, run_folder


def msg(key: str, tokens: str) -> str:
    return f"<current_observation><matchup>{key}</matchup><stats>{tokens}</stats></current_observation>"


def stage(spark, folder, values, start):
    rows = [(start + i, "t", 0, None, None, v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(str(folder))
    return start + len(values)


def test_run_folders_are_fresh_and_under_the_checkpoint_directory(spark):
    root = checkpoint_root(spark)
    a, b = run_folder(spark, "x"), run_folder(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
