"""Batch reconciliation of every dataset under two snapshot roots.

Datasets are discovered from a parallel listing of both roots and paired by
folder name. Each pair gets its verdict (one dataset at a time, each
comparison itself distributed), differing datasets get a capped JSON sample,
and the invalid verdicts form a discrepancy report. A failing dataset becomes
``failed`` and the run goes on.
"""

from __future__ import annotations

import hashlib
import shlex
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from snapdiff.options import DEFAULT_OPTIONS, DiffOptions
from snapdiff.plans.verdict import (
    DIFFERENT,
    HOT_KEY_PAIRS,
    FAILED,
    LEFT_MISSING,
    RIGHT_MISSING,
    SCHEMA_MISMATCH,
    Verdict,
    compare_pair,
    short_error,
    summary_frame,
)
from snapdiff.sources.datasets import data_files, list_roots, literal_path, read_dataset

STATE_COLUMNS = ["dataset", "side", "files", "bytes", "latest", "fingerprint"]


@dataclass(frozen=True)
class RunSettings:
    """Settings of a root reconciliation."""

    left_root: str
    right_root: str
    report_path: str | None = None
    sample_root: str | None = None
    keys: tuple[str, ...] = ()
    exclude_patterns: tuple[str, ...] = ()
    options: DiffOptions = field(default=DEFAULT_OPTIONS)
    membership_method: str = "exact"
    hot_key_pairs: int = HOT_KEY_PAIRS


_FLAGS = {
    "firstPath": "left_root",
    "secondPath": "right_root",
    "localResultPath": "report_path",
    "hdfsResultPath": "sample_root",
    "primaryKeys": "keys",
    "excluded": "exclude_patterns",
}


def parse_settings(text: str | Sequence[str]) -> RunSettings:
    """Settings from one string such as ``--firstPath=/a --secondPath=/b --primaryKeys=k1,k2``, or a list of arguments.

    In a string, quotes keep spaces together and backslashes stand for
    themselves, so exclusion patterns need no escaping.

    Flags are ``--firstPath``, ``--secondPath`` (the two roots),
    ``--localResultPath`` (where the report is saved), ``--hdfsResultPath``
    (root of the diff samples), ``--primaryKeys`` and ``--excluded`` (comma
    separated key names and whole-name exclusion patterns). A flag may be
    written ``--flag=value`` or ``--flag value``; the first occurrence wins. An
    unknown flag is an error.
    """
    if isinstance(text, str):
        words = shlex.shlex(text, posix=True, punctuation_chars=False)
        words.whitespace_split, words.escape, words.commenters = True, "", ""
        text = list(words)
    tokens = list(text)
    found: dict[str, str] = {}
    i = 0
    while i < len(tokens):
        token = tokens[i]
        if token.startswith("--"):
            name, eq, value = token[2:].partition("=")
            if not eq and i + 1 < len(tokens) and not tokens[i + 1].startswith("--"):
                value = tokens[i + 1]
                i += 1
            if name not in _FLAGS:
                raise ValueError(f"unknown setting --{name}; known are {', '.join('--' + f for f in _FLAGS)}")
            found.setdefault(_FLAGS[name], value)
        i += 1
    missing = [f for f in ("firstPath", "secondPath") if _FLAGS[f] not in found]
    if missing:
        raise ValueError(f"missing settings: {', '.join('--' + m for m in missing)}")

    def names(key: str) -> tuple[str, ...]:
        return tuple(p for p in found.get(key, "").split(",") if p)

    return RunSettings(
        left_root=found["left_root"],
        right_root=found["right_root"],
        report_path=found.get("report_path") or None,
        sample_root=found.get("sample_root") or None,
        keys=names("keys"),
        exclude_patterns=names("exclude_patterns"),
    )


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def output_state(spark: SparkSession, path: str) -> str:
    """``complete`` if a Spark write to ``path`` finished, ``partial`` if it was cut short, else ``absent``."""
    hpath, fs = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return "absent"
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS")
    return "complete" if fs.exists(marker) else "partial"


def settings_digest(settings: RunSettings) -> str:
    """A hash of the settings that decide a verdict and its sample."""
    deciding = (settings.keys, settings.exclude_patterns, settings.options, bool(settings.sample_root))
    return hashlib.sha256(repr(deciding).encode()).hexdigest()[:16]


def _sample_path(spark: SparkSession, settings: RunSettings, name: str, state: object) -> tuple[str, bool]:
    """Where a dataset's sample goes, and whether an earlier run on the same files and settings finished it."""
    of = hashlib.sha256(f"{settings_digest(settings)} {state}".encode()).hexdigest()[:16]
    path = f"{settings.sample_root.rstrip('/')}/{name}/{of}"
    found = output_state(spark, path)
    # A write cut short by a stopped run is left as it is; the new sample goes beside it.
    return (free_path(spark, path), False) if found == "partial" else (path, found == "complete")


def _compare_dataset(
    spark: SparkSession, settings: RunSettings, name: str, sides: dict[str, tuple], left_root: str, right_root: str
) -> Verdict:
    """The verdict of one dataset; ``sides`` has the state of its files by side."""
    sample_path, known = None, False
    try:
        if settings.sample_root:
            sample_path, known = _sample_path(spark, settings, name, sorted(sides.items()))
        left = read_dataset(spark, literal_path(left_root + name)) if "left" in sides else None
        right = read_dataset(spark, literal_path(right_root + name)) if "right" in sides else None
    except Exception as error:
        return Verdict(name, FAILED, False, message=short_error(error))
    verdict = compare_pair(
        name, left, right, settings.keys, exclude_patterns=settings.exclude_patterns,
        options=settings.options, sample_path=None if known else sample_path, sample_mode="errorifexists",
        membership_method=settings.membership_method, hot_key_pairs=settings.hot_key_pairs,
    )
    if known and verdict.status == DIFFERENT:
        verdict.sample_path = sample_path
    return verdict


def file_state(listing: DataFrame, left_root: str, right_root: str) -> DataFrame:
    """Per dataset and side: data file count, bytes, latest change and a hash of the file list."""
    files = data_files(listing, left_root, right_root, partitions=True)
    return files.groupBy("dataset", "side").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").alias("bytes"),
        F.max("modified_at").alias("latest"),
        F.bit_xor(F.xxhash64("path", "size_bytes", "modified_at")).alias("fingerprint"),
    )


def by_dataset(rows: Iterable[Row]) -> dict[str, dict[str, tuple]]:
    """Rows of :func:`file_state` as dataset -> side -> its state."""
    found: dict[str, dict[str, tuple]] = {}
    for r in rows:
        found.setdefault(r["dataset"], {})[r["side"]] = tuple(r[c] for c in STATE_COLUMNS[2:])
    return found


def compare_roots(
    spark: SparkSession,
    settings: RunSettings,
    only: Sequence[str] | None = None,
    concurrent_datasets: int = 4,
) -> DataFrame:
    """Reconcile every dataset under the two roots; returns the summary table.

    One row per dataset with a data file on either side. Loose files in a
    root, markers and hidden or temporary folders are ignored. When
    ``settings.report_path`` is set, the discrepancy report is saved there as
    text (beside an earlier run's report, with a numeric suffix, if one is
    already there). ``only`` restricts the run to the named datasets.

    Up to ``concurrent_datasets`` datasets are compared at once: their Spark
    jobs are submitted from separate threads and share the cluster, so small
    datasets do not leave executors idle while a large one finishes. Each
    dataset's failure stays its own verdict.
    """
    listing, lq, rq = list_roots(spark, settings.left_root, settings.right_root)
    found = by_dataset(file_state(listing, lq, rq).collect())
    todo = [name for name in sorted(found) if only is None or name in only]

    def run(name: str) -> Verdict:
        return _compare_dataset(spark, settings, name, found[name], lq, rq)

    with ThreadPoolExecutor(max_workers=max(1, concurrent_datasets)) as pool:
        verdicts = list(pool.map(run, todo))
    summary = summary_frame(spark, verdicts)
    if settings.report_path:
        save_report(discrepancy_report(summary), free_path(spark, settings.report_path))
    return summary


def free_path(spark: SparkSession, path: str) -> str:
    """``path`` if nothing is there yet, else the first free ``<path>.<n>``.

    An earlier run's report is never replaced: a rerun saves its own beside it.
    """
    candidate, n = path.rstrip("/"), 0
    while output_state(spark, candidate) != "absent":
        n += 1
        candidate = f"{path.rstrip('/')}.{n}"
    return candidate


def compare_roots_from_settings(spark: SparkSession, text: str) -> DataFrame:
    """:func:`compare_roots` driven by a settings string (see :func:`parse_settings`)."""
    return compare_roots(spark, parse_settings(text))


def invalid_datasets(summary: DataFrame) -> DataFrame:
    """The invalid verdicts, ordered by dataset name (code-point order)."""
    return summary.where(~F.col("is_valid")).orderBy("dataset")


def _detail() -> F.Column:
    l, r, d = F.col("left_count"), F.col("right_count"), F.col("diff_count")
    sample = F.coalesce(F.concat(F.lit("sample saved at "), F.col("sample_path")), F.lit("no sample saved"))
    status = F.col("status")
    return (
        F.when(status == DIFFERENT, F.format_string("left %d rows, right %d rows, %d differences; %s", l, r, d, sample))
        .when(
            status == SCHEMA_MISMATCH,
            F.format_string(
                "left %d rows, right %d rows; left columns %s; right columns %s; %s",
                l, r, F.col("left_columns"), F.col("right_columns"), F.col("message"),
            ),
        )
        .when(status == LEFT_MISSING, F.format_string("left dataset missing; right has %d rows", r))
        .when(status == RIGHT_MISSING, F.format_string("right dataset missing; left has %d rows", l))
        .when(status == FAILED, F.coalesce(F.col("message"), F.lit("failed")))
        .otherwise(F.coalesce(F.col("message"), status))
    )


def discrepancy_report(summary: DataFrame) -> DataFrame:
    """One entry per invalid dataset: ``position, dataset, status, detail``.

    Datasets that were compared come first in name order, failures last,
    also by name. The summary holds one row per dataset, so numbering it in
    one window is cheap.
    """
    invalid = summary.where(~F.col("is_valid"))
    failed_last = (F.col("status") == FAILED).cast("int")
    order = Window.orderBy(failed_last, F.col("dataset"))
    return invalid.select(
        F.row_number().over(order).cast("int").alias("position"),
        "dataset",
        "status",
        _detail().alias("detail"),
    )


def save_report(report: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Save the report as text, one line per entry in position order."""
    lines = report.orderBy("position").select(
        F.format_string("%d. %s [%s]: %s", "position", "dataset", "status", "detail").alias("value")
    )
    lines.coalesce(1).write.mode(mode).text(path)
