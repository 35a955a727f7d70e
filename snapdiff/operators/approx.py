"""Cheap estimates for very large snapshots: sketches, approximate quantiles and key sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.comparable import null_aware
from snapdiff.operators.diff import Comparison, diff, unmatched
from snapdiff.operators.stats import SIDE, diff_type_counts

# HyperLogLog++ relative standard deviation for key counts: about 0.5%, so a
# 2% error is four standard deviations away.
KEY_RSD = 0.005


def _key_value(frame: DataFrame, columns: Sequence[str]) -> Column:
    """One value per key whose hash keeps null key parts apart from each other."""
    types = {f.name: f.dataType for f in frame.schema.fields}
    return F.struct(*[null_aware(F.col(c), types[c]).alias(f"k{i}") for i, c in enumerate(columns)])


def distinct_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], rsd: float = KEY_RSD) -> DataFrame:
    """Estimated distinct keys per side (``left``, ``right``); a null key part is a value of its own.

    One pass per side with HyperLogLog++; only a fixed-size sketch per task
    is shuffled.
    """
    def side(frame: DataFrame, name: str) -> DataFrame:
        return frame.agg(F.approx_count_distinct(_key_value(frame, keys), rsd).cast("double").alias("approx_keys")).select(
            F.lit(name).alias(SIDE), "approx_keys"
        )

    return side(left, "left").unionByName(side(right, "right"))


def changed_keys(cmp: Comparison, rsd: float = KEY_RSD) -> DataFrame:
    """Estimated number of keys with a difference, from the one-sided rows, without the key match."""
    u = unmatched(cmp)
    keys = [f"c{i}" for i in cmp.key_positions]
    return u.agg(F.approx_count_distinct(_key_value(u, keys), rsd).cast("double").alias("approx_changed_keys"))


# Probability grid of the quantile sketch read-out: 1001 points, 0.001 apart.
QUANTILE_GRID = 1000


def quantiles(df: DataFrame, column: str, probabilities: Sequence[float], value_name: str = "value", accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles, one row per probability ``q``, each an actual value of ``column``.

    One aggregation computes the row count and a ``percentile_approx`` read
    at 1001 evenly spaced probabilities. For each ``q`` the grid point
    nearest the middle of rank ``round(q * n)`` is taken. Its rank is that
    nearest rank exactly while n <= 1000, and within 0.001 * n otherwise,
    plus the sketch's own error of n / ``accuracy``. (Reading the sketch at
    ``q`` itself gives rank ceil(q * n), a whole rank off for small n.)
    """
    grid = F.array(*[F.lit(i / QUANTILE_GRID) for i in range(QUANTILE_GRID + 1)])
    sketch = df.agg(
        F.count(F.col(column)).alias("_n"),
        F.percentile_approx(F.col(column), grid, accuracy).alias("_g"),
    )
    n = F.col("_n")
    rows = []
    for q in probabilities:
        target = (F.round(F.lit(float(q)) * n) - F.lit(0.5)) / n
        index = F.least(F.greatest(F.round(target * QUANTILE_GRID), F.lit(0)), F.lit(QUANTILE_GRID)).cast("int")
        value = F.when(n > 0, F.element_at(F.col("_g"), index + 1))
        rows.append(F.struct(F.lit(float(q)).alias("q"), value.cast("double").alias(value_name)))
    return sketch.select(F.inline(F.array(*rows)))


def key_sample_filter(frame: DataFrame, keys: Sequence[str], fraction: float) -> Column:
    """Deterministic key sample: the same keys are kept on both sides, with all their rows."""
    place = F.xxhash64(_key_value(frame, keys)).cast("double") / F.lit(2.0**64) + F.lit(0.5)
    return place < F.lit(float(fraction)) if fraction < 1 else F.lit(True)


def sampled_diff_estimate(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    fraction: float,
    *,
    exclude: Sequence[str] = (),
    exclude_patterns: Sequence[str] = (),
) -> DataFrame:
    """Diff row counts per label estimated from a consistent sample of keys.

    Every row whose key hashes into the sample is kept on both sides, so the
    sampled diff is the exact diff of those keys; counts are scaled by
    ``1 / fraction``, with an approximate 95% interval. Output: ``diff_type,
    sampled_rows, estimated_rows, low_95, high_95, sample_fraction``.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    ls = left.where(key_sample_filter(left, keys, fraction))
    rs = right.where(key_sample_filter(right, keys, fraction))
    counts = diff_type_counts(diff(ls, rs, keys, exclude=exclude, exclude_patterns=exclude_patterns), count_column="sampled_rows")
    estimate = F.col("sampled_rows") / F.lit(fraction)
    # Binomial standard error of a count scaled up from a key sample (rows of one key counted as independent).
    error = F.sqrt(F.col("sampled_rows") * F.lit(1.0 - fraction)) / F.lit(fraction)
    return counts.select(
        "diff_type",
        "sampled_rows",
        estimate.alias("estimated_rows"),
        F.greatest(estimate - F.lit(1.96) * error, F.col("sampled_rows").cast("double")).alias("low_95"),
        (estimate + F.lit(1.96) * error).alias("high_95"),
        F.lit(float(fraction)).alias("sample_fraction"),
    )
