"""One verdict per pair of datasets: counts, validity and the reason when they cannot be compared."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.operators.diff import HOT_KEY_PAIRS, SchemaMismatch, diff_from_unmatched, first_keys, prepare, unmatched
from snapdiff.operators.stats import comparison_counts
from snapdiff.options import DEFAULT_OPTIONS, DiffOptions
from snapdiff.sources.sinks import write_diff_sample

SUMMARY_SCHEMA = (
    "dataset string, status string, is_valid boolean, left_count bigint, right_count bigint, "
    "diff_count bigint, left_columns string, right_columns string, message string, sample_path string"
)

BOTH_MISSING = "both_missing"
LEFT_MISSING = "left_missing"
RIGHT_MISSING = "right_missing"
SCHEMA_MISMATCH = "schema_mismatch"
EQUAL = "equal"
DIFFERENT = "different"
FAILED = "failed"


@dataclass
class Verdict:
    """The outcome of comparing one dataset pair; fields that do not apply are ``None``."""

    dataset: str
    status: str
    is_valid: bool
    left_count: int | None = None
    right_count: int | None = None
    diff_count: int | None = None
    left_columns: str | None = None
    right_columns: str | None = None
    message: str | None = None
    sample_path: str | None = None

    def row(self) -> tuple:
        return astuple(self)


def summary_frame(spark: SparkSession, verdicts: Sequence[Verdict]) -> DataFrame:
    """Verdicts as a summary table (one row per dataset)."""
    return spark.createDataFrame([v.row() for v in verdicts], SUMMARY_SCHEMA)


def short_error(error: BaseException) -> str:
    """A one-line description of an error, using the JVM exception's own message when there is one."""
    java = getattr(error, "java_exception", None)
    if java is not None:
        # The deepest cause names the actual problem (a corrupt file, a type
        # conflict); the outer layers carry run-specific stage and task ids.
        root = java
        while root.getCause() is not None and root.getCause() != root:
            root = root.getCause()
        text = str(root.toString()).strip().splitlines()
        name = str(root.getClass().getSimpleName())
    else:
        text = str(error).strip().splitlines()
        name = type(error).__name__
    first = text[0] if text else ""
    return first if first.startswith(name) else f"{name}: {first}"


def _count(frames: Sequence[DataFrame]) -> list[int]:
    """Row counts of several frames in one Spark job."""
    parts = [f.agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n") for i, f in enumerate(frames)]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    got = {r["i"]: r["n"] for r in union.collect()}
    return [got[i] for i in range(len(frames))]


def compare_pair(
    name: str,
    left: DataFrame | None,
    right: DataFrame | None,
    keys: Sequence[str] = (),
    *,
    exclude: Sequence[str] = (),
    exclude_patterns: Sequence[str] = (),
    options: DiffOptions = DEFAULT_OPTIONS,
    sample_path: str | None = None,
    sample_size: int | None = 100,
    sample_mode: str = "errorifexists",
    membership_method: str = "exact",
    hot_key_pairs: int = HOT_KEY_PAIRS,
) -> Verdict:
    """Compare one optional pair of datasets and return its verdict.

    The first condition that holds decides: neither side present
    (``both_missing``, valid), one side absent (``left_missing`` or
    ``right_missing`` with the other count), a broken schema rule
    (``schema_mismatch`` with both counts and both column lists before
    exclusion), else ``equal`` or ``different`` by whether the diff has
    rows. Any error turns into ``failed`` with its message. When the diff has
    rows and ``sample_path`` is given, a capped sample is saved there as JSON
    lines. ``membership_method`` is passed to :func:`unmatched`.

    Counting runs as one job. The one-sided rows are kept in memory and on
    disk between the count and the sample, so the full data is shuffled once;
    a lost executor's blocks are recomputed from the lineage. A key with more
    than ``hot_key_pairs`` one-sided rows or pairs is spread over several
    tasks of the sample's key match.
    """
    try:
        if left is None and right is None:
            return Verdict(name, BOTH_MISSING, True)
        if left is None:
            return Verdict(name, LEFT_MISSING, False, right_count=_count([right])[0])
        if right is None:
            return Verdict(name, RIGHT_MISSING, False, left_count=_count([left])[0])
        try:
            cmp = prepare(left, right, keys, exclude=exclude, exclude_patterns=exclude_patterns, options=options)
        except SchemaMismatch as mismatch:
            lc, rc = _count([left, right])
            return Verdict(
                name, SCHEMA_MISMATCH, False, lc, rc, None,
                "::".join(left.columns), "::".join(right.columns),
                f"{mismatch.check.rule}: {mismatch.check.message}",
            )
        rows = unmatched(cmp, membership_method).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            lc, rc, dc = comparison_counts(cmp, left, right, rows).first()
            if dc == 0:
                return Verdict(name, EQUAL, True, lc, rc, 0)
            written = None
            if sample_path is not None:
                # Each key gives a diff row at least, so the sample lies within its first keys.
                few = rows if cmp.keyless or sample_size is None else first_keys(cmp, rows, sample_size)
                d = diff_from_unmatched(cmp, few, hot_pairs=hot_key_pairs)
                write_diff_sample(d, sample_path, cmp.keys, sample_size, sample_mode, options)
                written = sample_path
            return Verdict(name, DIFFERENT, False, lc, rc, dc, sample_path=written)
        finally:
            rows.unpersist()
    except Exception as error:
        return Verdict(name, FAILED, False, message=short_error(error))


def verdict_frame(spark: SparkSession, verdict: Verdict) -> DataFrame:
    """One verdict as a one-row summary table."""
    return summary_frame(spark, [verdict])
