"""Bringing a drifted copy of a snapshot root back in line with its source.

The roots are reconciled, each dataset that disagrees is written anew from the
source, and what was written is reconciled again. A dataset is first written in
full to a hidden folder of the copy's root and then moved into its place; the
files that it replaces are moved to another hidden folder and never deleted. A
repair that was stopped leaves each dataset either as it was, repaired, or
absent, and the next repair completes it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from snapdiff.plans.roots import RunSettings, compare_roots
from snapdiff.plans.verdict import DIFFERENT, RIGHT_MISSING, SCHEMA_MISMATCH
from snapdiff.sources.datasets import literal_path

#: Verdicts after which the source's rows replace the copy's.
DISAGREEING = (DIFFERENT, SCHEMA_MISMATCH, RIGHT_MISSING)
#: Hidden folders under the copy's root; a listing of datasets skips both.
STAGED, REPLACED = "_repairing", "_replaced"
REPAIR_SCHEMA = "dataset string, status_before string, action string, status_after string, rows_written bigint"


def move_folder(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder, making the target's parent first; False if there is no such folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    start, end = path(source), path(target)
    fs = start.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(start):
        return False
    if fs.exists(end):
        raise FileExistsError(f"{target} is already there")
    fs.mkdirs(end.getParent())
    if not fs.rename(start, end):
        raise OSError(f"could not move {source} to {target}")
    return True


def replace_dataset(spark: SparkSession, rows: DataFrame, root: str, name: str) -> str | None:
    """Put ``rows`` in place of dataset ``name`` under ``root``; returns where its former files are now, if it had any.

    The write is complete before anything moves. ``rows`` must not read the
    files that they replace.
    """
    root, run = root.rstrip("/"), uuid.uuid4().hex[:12]
    staged, former = f"{root}/{STAGED}/{name}-{run}", f"{root}/{REPLACED}/{name}-{run}"
    rows.write.mode("errorifexists").parquet(staged)
    replaced = move_folder(spark, f"{root}/{name}", former)
    move_folder(spark, staged, f"{root}/{name}")
    return former if replaced else None


def repair_root(spark: SparkSession, settings: RunSettings) -> DataFrame:
    """Make the datasets under ``settings.right_root`` equal to those under ``settings.left_root``.

    Gives one row per dataset found on either side: both verdicts, the action
    (``replaced``, ``added`` where the copy had none, or ``kept``) and the rows
    written. Datasets that only the copy has, equal ones and those that can't be
    compared are kept, files and all; their verdict isn't computed again. So a
    second repair writes nothing. Repeated rows are copied as often as the source
    holds them. Keys and exclusions of ``settings`` decide what counts as equal.
    """
    before = {r["dataset"]: r for r in compare_roots(spark, settings).collect()}
    wrong = [name for name, verdict in before.items() if verdict["status"] in DISAGREEING]
    for name in wrong:
        source = spark.read.parquet(literal_path(f"{settings.left_root.rstrip('/')}/{name}"))
        replace_dataset(spark, source, settings.right_root, name)
    after = {}
    if wrong:
        after = {r["dataset"]: r["status"] for r in compare_roots(spark, settings, only=wrong).collect()}
    rows = []
    for name, verdict in sorted(before.items()):
        action = "kept" if name not in wrong else "added" if verdict["status"] == RIGHT_MISSING else "replaced"
        written = verdict["left_count"] if name in wrong else 0
        rows.append((name, verdict["status"], action, after.get(name, verdict["status"]), written))
    return spark.createDataFrame(rows, REPAIR_SCHEMA)
