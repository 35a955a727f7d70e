"""Incremental root reconciliation: compare again only the datasets whose files changed.

Each run records, per dataset and side, a summary of its data files (count,
bytes, latest change and an order-independent hash of path, size and
modification time) next to the verdicts. The next run lists the roots again;
a dataset whose file summary is unchanged on both sides, under the same keys
and exclusions, keeps its earlier
verdict and sample, unless that verdict was ``failed``. Every other dataset
is compared again and gets a sample of its own run. Runs are kept as
``<state_root>/run=<n>``; a run counts once its verdicts are written, so a
stopped run is simply done again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from snapdiff.plans.roots import (
    STATE_COLUMNS,
    RunSettings,
    _compare_dataset,
    by_dataset,
    discrepancy_report,
    file_state,
    save_report,
    settings_digest,
)
from snapdiff.plans.verdict import FAILED, SUMMARY_SCHEMA, Verdict, summary_frame
from snapdiff.sources.datasets import list_roots


def _runs(spark: SparkSession, state_root: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(state_root)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    runs = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("run="):
            runs.append(int(name.split("=", 1)[1]))
    return sorted(runs)


def _finished(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/verdicts/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def compare_roots_incremental(
    spark: SparkSession, settings: RunSettings, state_root: str, concurrent_datasets: int = 4
) -> DataFrame:
    """Reconcile the roots, reusing verdicts of datasets whose files did not change since the last run."""
    state_root = state_root.rstrip("/")
    runs = _runs(spark, state_root)
    finished = [r for r in runs if _finished(spark, f"{state_root}/run={r}")]
    run = (max(runs) + 1) if runs else 0

    listing, lq, rq = list_roots(spark, settings.left_root, settings.right_root)
    current = file_state(listing, lq, rq)
    schema = T.StructType(current.schema.fields).add("settings", T.StringType())
    # Collected once: a file that changes during the run counts as changed next time.
    current_rows = current.select(*STATE_COLUMNS).collect()
    now = by_dataset(current_rows)
    deciding = settings_digest(settings)

    before_state: dict[str, dict] = {}
    before_verdicts: dict[str, Verdict] = {}
    if finished:
        last = f"{state_root}/run={finished[-1]}"
        before = spark.read.schema(schema).parquet(f"{last}/files").collect()
        before_state = by_dataset(r for r in before if r["settings"] == deciding)
        for r in spark.read.schema(SUMMARY_SCHEMA).parquet(f"{last}/verdicts").collect():
            before_verdicts[r["dataset"]] = Verdict(*r)

    sample_root = settings.sample_root.rstrip("/") if settings.sample_root else None
    run_settings = settings
    if sample_root:
        run_settings = RunSettings(
            settings.left_root, settings.right_root, None, f"{sample_root}/run={run}",
            settings.keys, settings.exclude_patterns, settings.options, settings.membership_method,
            settings.hot_key_pairs,
        )

    def verdict(name: str) -> Verdict:
        earlier = before_verdicts.get(name)
        if earlier is not None and earlier.status != FAILED and before_state.get(name) == now[name]:
            return earlier
        return _compare_dataset(spark, run_settings, name, now[name], lq, rq)

    with ThreadPoolExecutor(max_workers=max(1, concurrent_datasets)) as pool:
        verdicts = list(pool.map(verdict, sorted(now)))
    summary = summary_frame(spark, verdicts)
    run_path = f"{state_root}/run={run}"
    state = spark.createDataFrame([(*r, deciding) for r in current_rows], schema)
    state.write.mode("errorifexists").parquet(f"{run_path}/files")
    summary.coalesce(1).write.mode("errorifexists").parquet(f"{run_path}/verdicts")
    if settings.report_path:
        save_report(discrepancy_report(summary), f"{settings.report_path.rstrip('/')}/run={run}")
    return spark.read.schema(SUMMARY_SCHEMA).parquet(f"{run_path}/verdicts")
