"""Lines that many documents share, counted in levels of sorted runs.

Line hashes are kept like a log-structured index: each batch of documents adds
a sorted run of (line, documents that hold it), and once a level holds
``fan_in`` runs they are merged into one run of the next level. A batch first
drops, by an anti-join with the runs, the lines already known to be frequent,
so boilerplate is not counted again. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.llm.text import SPACE, lower_ascii
from snapdiff.session import saved

LINE = ["line_a", "line_b"]
ROW = ["doc_id", "text_key"]


class LineRuns:
    """How many documents hold each line, as levels of sorted runs."""

    def __init__(self, min_docs: int, fan_in: int = 4):
        self.min_docs, self.fan_in = min_docs, fan_in
        self.levels: list[list[DataFrame]] = [[]]

    def counts(self, runs: list[DataFrame]) -> DataFrame:
        merged = runs[0]
        for run in runs[1:]:
            merged = merged.unionByName(run)
        return merged.groupBy(*LINE).agg(F.sum("docs").alias("docs"))

    def frequent(self) -> DataFrame | None:
        """The lines found in at least ``min_docs`` documents so far; None before the first batch."""
        runs = [run for level in self.levels for run in level]
        return self.counts(runs).filter(F.col("docs") >= self.min_docs).select(*LINE) if runs else None

    def add(self, lines: DataFrame) -> None:
        """Count the lines of further documents; no document may come in two batches."""
        if (known := self.frequent()) is not None:
            lines = lines.join(known, LINE, "left_anti")
        held = lines.select(*LINE, *ROW).distinct().groupBy(*LINE).agg(F.count("*").alias("docs"))
        self.levels[0].append(saved(held.sortWithinPartitions(*LINE), "line-run"))
        for level, runs in enumerate(self.levels):
            if len(runs) < self.fan_in:
                break
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(saved(self.counts(runs).sortWithinPartitions(*LINE), "line-run"))
            self.levels[level] = []


def line_keys(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """Each line of ``docs`` (doc_id, text) by position, with two 64-bit hashes of its key.

    The key is the line without surrounding white space and with A-Z
    lower-cased. Lines whose key is shorter than ``min_chars`` are left out.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = docs.select(
        "doc_id", F.xxhash64(text).alias("text_key"), F.posexplode(F.split(lower_ascii(text), "\n")).alias("at", "line")
    )
    key = F.btrim("line", F.lit(SPACE))
    return lines.select(*ROW, "at", key.alias("key")).filter(F.length("key") >= min_chars).select(
        *ROW, "at", F.xxhash64("key").alias("line_a"), F.xxhash64(F.lit(1), "key").alias("line_b")
    )


def drop_frequent_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, batches: int = 4, fan_in: int = 4
) -> DataFrame:
    """``doc_id``, the ``text`` without lines that ``min_docs`` documents hold, ``n_lines`` and ``n_dropped``.

    Such a line goes from every document. A null or empty text is one empty
    line and stays empty. Rows that repeat both id and text count as one
    document, and each comes back. An empty table gives an empty result.
    """
    batch = F.pmod(F.xxhash64(*ROW), F.lit(batches)).cast("int")
    lines = saved(line_keys(docs, min_chars).withColumn("batch", batch), "lines", "batch")
    runs = LineRuns(min_docs, fan_in)
    for number in range(batches):
        runs.add(lines.filter(F.col("batch") == number))
    dropped = (
        lines.join(runs.frequent(), LINE, "left_semi")
        .groupBy(*ROW).agg(F.collect_set("at").alias("dropped"))
        .select(F.col("doc_id").alias("id_"), F.col("text_key").alias("key_"), "dropped")
    )
    text = F.coalesce(F.col("text"), F.lit(""))
    whole = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), "dropped")
    return (
        whole.join(dropped, F.col("doc_id").eqNullSafe(F.col("id_")) & (F.col("text_key") == F.col("key_")), "left")
        .select("doc_id", "text", "dropped", F.split("text", "\n").alias("parts"))
        .select(
            "doc_id",
            F.when(F.col("dropped").isNull(), F.col("text"))
            .otherwise(F.array_join(F.transform(kept, lambda at: F.get("parts", at)), "\n")).alias("text"),
            F.size("parts").cast("long").alias("n_lines"),
            F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
        )
    )

