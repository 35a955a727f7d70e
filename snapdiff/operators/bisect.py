"""Locating differing keys by comparing fingerprints of key ranges, round by round.

Keys are hashed into ranges; per range and side the hashes of all rows are
summed into a fingerprint, combined map-side, so that the first round shuffles
a few numbers per task and range. Ranges whose fingerprints agree hold the same
rows on both sides (up to a hash collision) and are dropped. Only the others'
rows are reduced to their distinct fingerprints, stored, and split further in
the next round; what the last round leaves is compared key by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.comparable import null_aware, row_fingerprint
from snapdiff.operators.diff import LEFT_TAG, MASK, RIGHT_TAG, Comparison
from snapdiff.session import saved

# A round's differing ranges are broadcast: at most 2 ** MOST_BITS numbers.
MOST_BITS = 20
# Hashes are summed in parts of so many bits, so that a sum holds 2 ** 39 rows.
PART_BITS = 24


def _fingerprints(cmp: Comparison) -> DataFrame:
    """Every row of both sides as ``(_mask, key columns, _kh, _h1, _h2)``."""
    u = cmp.tagged_union()
    types = {f.name: f.dataType for f in u.schema.fields}
    h1, h2 = row_fingerprint([F.col(c) for c in cmp.positional], [types[c] for c in cmp.positional])
    keys = [f"c{i}" for i in cmp.key_positions]
    key_hash = F.xxhash64(*[null_aware(F.col(k), types[k]) for k in keys])
    return u.select(MASK, *keys, key_hash.alias("_kh"), h1.alias("_h1"), h2.alias("_h2"))


def _differing(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """The groups whose sums of row hashes, or numbers of rows, differ between the sides."""

    def low_bits(hashed: Column) -> Column:
        return hashed.bitwiseAND(F.lit((1 << PART_BITS) - 1))

    parts = [low_bits(F.shiftrightunsigned(h, shift)) for h in ("_h1", "_h2") for shift in (0, PART_BITS)]
    differs = F.lit(False)
    sums = []
    for i, part in enumerate([F.lit(1).cast("long"), *parts]):
        # Left rows count up and right rows count down: equal sides cancel.
        sums.append(F.sum(F.when(F.col(MASK) == LEFT_TAG, part).when(F.col(MASK) == RIGHT_TAG, -part)).alias(f"_s{i}"))
        differs = differs | (F.col(f"_s{i}") != 0)
    return rows.groupBy(*group).agg(*sums).where(differs).select(*group)


def bisect_differences(cmp: Comparison, bucket_bits: Sequence[int] = (10, 20)) -> DataFrame:
    """Distinct keys whose sets of distinct compared rows differ between the sides.

    Includes keys present on one side only; copy counts do not matter. Each
    entry of ``bucket_bits`` (at most 20) is one round, splitting the key-hash
    space into ``2 ** bits`` ranges and keeping only ranges that differ. The
    fingerprints that a round leaves are stored in the checkpoint folder.
    """
    if any(not 0 < bits <= MOST_BITS for bits in bucket_bits):
        raise ValueError(f"bucket_bits must lie between 1 and {MOST_BITS}: {list(bucket_bits)}")
    rows = _fingerprints(cmp)
    for bits in bucket_bits:
        ranged = rows.withColumn("_b", F.shiftrightunsigned("_kh", 64 - bits))
        kept = ranged.join(F.broadcast(_differing(ranged, ["_b"])), "_b", "left_semi").drop("_b")
        rows = saved(kept.distinct(), f"fingerprints-{bits}")
    if not bucket_bits:
        rows = rows.distinct()
    keys = [f"c{i}" for i in cmp.key_positions]
    found = _differing(rows, ["_kh", *keys])
    return found.select(*[cmp.output(found, i).alias(k) for k, i in zip(cmp.keys, cmp.key_positions)])
