"""Mixing a corpus to target weights by iterative proportional fitting.

The tokens of every combination of source, language and topic are counted.
Each combination's sampling probability is then raked, one dimension after
another, until the expected tokens of every source, language and topic meet
their targets. Documents are drawn by a hash of their id, so a repeated run
draws the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.llm.text import small_batches
from snapdiff.llm.words import U64, hashed_words, parts
from snapdiff.session import saved

DIMENSIONS = ["source", "lang", "topic"]


def word_groups(docs: DataFrame, groups: int) -> DataFrame:
    """doc_id, source and lang as text, n_tokens, and how many of the words fall in each of ``groups`` vocabularies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, column in parts(batch.column(3)):
                words, starts = hashed_words(column)
                cell = np.repeat(np.arange(len(column)), np.diff(starts)) * groups + (words % U64(groups)).astype("i8")
                counts = np.bincount(cell, minlength=len(column) * groups)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(first, len(column)) for i in range(3)]
                    + [pa.array(np.diff(starts)), pa.FixedSizeListArray.from_arrays(pa.array(counts), groups).cast(pa.list_(pa.int64()))],
                    ["doc_id", "source", "lang", "n_tokens", "words"],
                )

    named = [F.coalesce(F.col(c).cast("string"), F.lit("(none)")).alias(c) for c in ("source", "lang")]
    return docs.select(F.col("doc_id").cast("long"), *named, "text").mapInArrow(
        run, "doc_id long, source string, lang string, n_tokens long, words array<long>"
    )


def with_topics(docs: DataFrame, topics: int = 8) -> DataFrame:
    """doc_id, source, lang, n_tokens and topic of ``docs`` (doc_id, text, source, lang).

    The vocabulary is split by hash into ``topics`` parts. A document's topic
    is the part that it uses most in proportion to the whole corpus; without
    words it is part 0.
    """
    small_batches(docs.sparkSession)
    rows = saved(word_groups(docs, topics), "mixing-words")
    totals = rows.agg(*[F.sum(F.col("words")[i]).alias(str(i)) for i in range(topics)]).first()
    lift = F.array(*[F.col("words")[i] / F.lit(float(totals[i] or 1)) for i in range(topics)])
    topic = F.array_position(lift, F.array_max(lift)) - 1
    return rows.select("doc_id", "source", "lang", "n_tokens", topic.cast("string").alias("topic"))


def reachable(tokens: np.ndarray, shares: np.ndarray, budget: float) -> np.ndarray:
    """Tokens per category in proportion to ``shares``; where one has too few, all of them, and the others more."""
    wanted, full = np.zeros(len(tokens)), np.zeros(len(tokens), bool)
    while not full.all():
        left = budget - tokens[full].sum()
        wanted = np.where(full, tokens, left * shares / max(shares[~full].sum(), 1e-300))
        over = ~full & (wanted > tokens)
        if not over.any():
            break
        full |= over
    return np.minimum(wanted, tokens)


def rake(cells: pd.DataFrame, shares: dict[str, dict[str, float]], keep: float, rounds: int = 500) -> np.ndarray:
    """A sampling probability for each row of ``cells`` (the dimensions and ``tokens``).

    Expected tokens add up to ``keep`` of all and meet ``shares`` of each
    dimension as nearly as the cells allow, with no probability over 1.
    """
    tokens = cells["tokens"].to_numpy(float)
    margins = []
    for name, of in shares.items():
        codes, names = pd.factorize(cells[name])
        share = np.array([of.get(x, 0.0) for x in names])
        margins.append((codes, reachable(np.bincount(codes, tokens), share, keep * tokens.sum())))
    chance = np.full(len(cells), float(keep))
    for _ in range(rounds):
        before = chance
        for codes, wanted in margins:
            now = np.bincount(codes, tokens * chance)
            chance = np.minimum(1, chance * (wanted / np.maximum(now, 1e-300))[codes])
        if np.abs(chance - before).max(initial=0) < 1e-9:
            break
    return chance


def tempered(cells: pd.DataFrame, name: str, power: float) -> dict[str, float]:
    """Shares of tokens raised to ``power``, which lifts small categories."""
    share = (cells.groupby(name)["tokens"].sum() / max(1, cells["tokens"].sum())) ** power
    return (share / max(share.sum(), 1e-300)).to_dict()


def mix_documents(
    docs: DataFrame, keep: float = 0.8, shares: dict[str, dict[str, float]] | None = None, power: float = 0.7,
    topics: int = 8, seed: int = 0,
) -> DataFrame:
    """One row per row of ``docs``: doc_id, source, lang, topic, n_tokens, chance and kept.

    ``shares`` gives target shares of tokens by dimension (source, lang,
    topic); a dimension left out gets its own shares raised to ``power``.
    ``keep`` is the share of all tokens to draw. A null source or language is
    the category ``(none)``. Documents without words cost nothing and are
    drawn with their cell's chance; repeated ids are drawn together.
    """
    rows = with_topics(docs, topics)
    cells = rows.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("tokens")).orderBy(*DIMENSIONS).toPandas()
    wanted = {name: (shares or {}).get(name) or tempered(cells, name, power) for name in DIMENSIONS}
    cells["chance"] = rake(cells, wanted, keep)
    chances = docs.sparkSession.createDataFrame(
        cells[[*DIMENSIONS, "chance"]], "source string, lang string, topic string, chance double"
    )
    drawn = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return rows.join(chances, DIMENSIONS).select(
        "doc_id", *DIMENSIONS, "n_tokens", "chance", (drawn < F.col("chance")).alias("kept")
    )


def draw_mixture(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`mix_documents` draws with the same ``settings``."""
    kept = mix_documents(docs, **settings).filter("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].cast("long").eqNullSafe(kept["kept_id"]), "left_semi")
