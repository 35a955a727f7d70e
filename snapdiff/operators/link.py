"""Linking the records of two tables that share no key, by what their fields say.

Records that agree in every field are paired first, by grouping alone. The
rest meet only where they share a blocking value, such as an e-mail address.
Each such pair gets a score from its fields, and the best pairs are taken one
to one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.session import saved

#: Pairs that one blocking value may bring together before a second value must agree too.
MOST_PAIRS = 10_000


@dataclass(frozen=True)
class Field:
    """What two records are compared by: ``words`` is an array of strings (null or empty: unknown) and counts ``weight``."""

    name: str
    words: Column
    weight: float = 1.0


def text_words(text: Column) -> Column:
    """The different words of a text, in lower case; signs separate them."""
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != ""))


def _records(table: DataFrame, ids: Sequence[str], fields: Sequence[Field], blocks: Sequence[Column]) -> DataFrame:
    """The distinct records: id, one array per field, and all blocking values as (number, value)."""

    def marked(block: Column, mark: Column) -> Column:
        return F.transform(F.coalesce(block, F.array().cast("array<string>")), lambda value: F.concat(mark, value))

    values = [marked(block, F.lit(f"{i}:")) for i, block in enumerate(blocks)]
    known = [F.when(F.size(f.words) > 0, F.array_sort(f.words)).alias(f"f{i}") for i, f in enumerate(fields)]
    return table.select(
        F.struct(*[table[name].alias(name) for name in ids]).alias("id"), *known,
        F.array_distinct(F.filter(F.concat(*values), lambda v: v.isNotNull())).alias("blocks"),
    ).distinct()


def _equal_records(left: DataFrame, right: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Records that agree in every field, paired in the order of their ids where several do."""

    def numbered(records: DataFrame, side: str) -> DataFrame:
        order = Window.partitionBy(*fields).orderBy("id")
        return records.select(*fields, F.col("id").alias(side), F.row_number().over(order).alias("number"))

    a, b = numbered(left, "left_id"), numbered(right, "right_id")
    same = a["number"] == b["number"]
    for field in fields:
        same &= a[field].eqNullSafe(b[field])
    told = F.coalesce(*[F.size(a[field]) for field in fields]).isNotNull()
    return a.join(b, same).where(told).select("left_id", "right_id", F.lit(1.0).alias("score"))


def _candidates(left: DataFrame, right: DataFrame, most_pairs: int) -> DataFrame:
    """Pairs of record numbers that share a blocking value, or two where one of them is very common."""

    def blocks(records: DataFrame, side: str) -> DataFrame:
        return records.select(F.col("number").alias(side), F.explode("blocks").alias("block"), "blocks")

    a, b = blocks(left, "l"), blocks(right, "r")
    sizes = a.groupBy("block").agg(F.count("*").alias("ln")).join(b.groupBy("block").agg(F.count("*").alias("rn")), "block")
    sizes = sizes.withColumn("common", F.col("ln") * F.col("rn") > most_pairs).select("block", "common")

    def narrowed(side: DataFrame) -> DataFrame:
        others = F.transform(F.array_except("blocks", F.array("block")), lambda v: F.concat_ws(
            "\n", F.least(v, F.col("block")), F.greatest(v, F.col("block"))
        ))
        return side.join(sizes, "block").withColumn("block", F.explode(F.when(F.col("common"), others).otherwise(F.array("block"))))

    a, b = narrowed(a).select("l", "block"), narrowed(b).select("r", "block")
    return a.join(b, "block").select("l", "r").distinct()


def similarity(fields: Sequence[Field]) -> Column:
    """The weighted share of words that two records have in common, over the fields known for both."""
    shared, known = F.lit(0.0), F.lit(0.0)
    for i, field in enumerate(fields):
        a, b = F.col(f"l.f{i}"), F.col(f"r.f{i}")
        both = a.isNotNull() & b.isNotNull()
        overlap = F.size(F.array_intersect(a, b)) / F.greatest(F.size(F.array_union(a, b)), F.lit(1))
        shared += F.when(both, field.weight * overlap).otherwise(0.0)
        known += F.when(both, field.weight).otherwise(0.0)
    return F.when(known > 0, shared / known).otherwise(0.0)


def best_pairs(pairs: DataFrame) -> DataFrame:
    """A one-to-one choice from ``pairs`` (l, r, score): the best pair of all, the best of what it leaves, and so on.

    Each round takes every pair that is the best of both its records, so a
    few rounds do.
    """
    order = [F.desc("score"), "l", "r"]
    chosen, left = None, saved(pairs, "pairs")
    while left.take(1):
        ranked = left.withColumn("of_l", F.row_number().over(Window.partitionBy("l").orderBy(*order)))
        ranked = ranked.withColumn("of_r", F.row_number().over(Window.partitionBy("r").orderBy(*order)))
        taken = saved(ranked.where("of_l = 1 and of_r = 1").select("l", "r", "score"), "chosen-pairs")
        chosen = taken if chosen is None else chosen.unionByName(taken)
        left = saved(left.join(taken.select("l"), "l", "left_anti").join(taken.select("r"), "r", "left_anti"), "pairs")
    return pairs.limit(0) if chosen is None else chosen


def link_records(
    left: DataFrame, right: DataFrame, ids: Sequence[str], fields: Sequence[Field], blocks: Sequence[Column],
    threshold: float = 0.5, most_pairs: int = MOST_PAIRS,
) -> DataFrame:
    """Which record of ``left`` is which of ``right``: left_id and right_id (structs of ``ids``) and score.

    ``fields`` say how records are compared and ``blocks`` (arrays of strings)
    where they may meet. Both are expressions over the columns that the tables
    share. A record is a distinct combination of ids and fields, and has one
    partner at most. Pairs below ``threshold`` are left out. Where a blocking
    value would bring together more than ``most_pairs`` pairs, they must share
    a second one.
    """
    names = [f"f{i}" for i in range(len(fields))]
    a, b = (saved(_records(t, ids, fields, blocks), "records") for t in (left, right))
    equal = saved(_equal_records(a, b, names), "equal-records")

    def rest(records: DataFrame, side: str) -> DataFrame:
        own = F.struct("id", *names)
        linked = equal.select(F.col(side).alias("linked"))
        open_ = records.join(linked, records["id"].eqNullSafe(linked["linked"]), "left_anti")
        return saved(open_.withColumn("number", F.xxhash64(own.cast("string"))), "open-records")

    a, b = rest(a, "left_id"), rest(b, "right_id")
    pairs = _candidates(a, b, most_pairs)
    l = a.select(F.col("number").alias("l"), F.struct(*names).alias("left"))
    r = b.select(F.col("number").alias("r"), F.struct(*names).alias("right"))
    scored = pairs.join(l, "l").join(r, "r").select("l", "r", F.col("left").alias("a"), F.col("right").alias("b"))
    scored = scored.select(F.struct("l", "r").alias("pair"), F.col("a").alias("l"), F.col("b").alias("r"))
    scored = scored.select("pair.l", "pair.r", similarity(fields).alias("score")).where(F.col("score") >= threshold)
    chosen = best_pairs(scored)
    found = chosen.join(a.select(F.col("number").alias("l"), F.col("id").alias("left_id")), "l").join(
        b.select(F.col("number").alias("r"), F.col("id").alias("right_id")), "r"
    )
    return equal.unionByName(found.select("left_id", "right_id", "score"))
