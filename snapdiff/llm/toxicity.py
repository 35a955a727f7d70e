"""Toxicity from two language models, one of toxic and one of ordinary documents.

Each model rests on Kneser-Ney continuation counts: in how many different
texts of its class a word goes on to appear, not how often. Every count is
discounted by its sampling error, and what is taken off falls back to
frequencies that both classes share, drawn from the labelled texts and from
the whole corpus. So a rare word, or one as common in either class, says
nothing. A document's evidence is the mean difference of its two
log-likelihoods per word, turned into a probability by a logistic curve.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.llm.text import small_batches
from snapdiff.llm.words import SIGNS, U64, hashed_words, mix, parts
from snapdiff.session import saved

#: A count is discounted by this many standard errors.
DISCOUNT = 3.0
#: The corpus frequencies weigh this share of the labelled texts' own.
CORPUS_WEIGHT = 0.01


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The place of each key, or the length of ``sorted_keys`` if it isn't there."""
    at = np.searchsorted(sorted_keys, keys)
    return np.where(np.append(sorted_keys, U64(0))[at] == keys, at, len(sorted_keys))


@dataclass
class ClassModels:
    """Known words with the log of how much likelier each is in toxic texts; the last ratio is for other words."""

    words: np.ndarray
    ratios: np.ndarray
    slope: float = 1.0
    level: float = 0.0

    def evidence(self, column: pa.Array) -> np.ndarray:
        """Per text, the mean log-likelihood ratio of its words; 0 without words."""
        out = np.zeros(len(column))
        for first, texts in parts(column):
            words, starts = hashed_words(texts, SIGNS)
            total = np.append(0, np.cumsum(self.ratios[find(self.words, words)]))
            out[first:first + len(texts)] = (total[starts[1:]] - total[starts[:-1]]) / np.maximum(1, np.diff(starts))
        return out

    def score(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.evidence(column) + self.level, -500, 500)))


def log_ratio(seen: dict[int, int], in_corpus: int) -> Column:
    """How much likelier a word is in toxic texts, from the texts that hold it: toxic, ordinary and corpus.

    ``seen`` and ``in_corpus`` are the sums of these counts over all words. It
    is exactly 0 where neither class differs by more than the discount.
    """
    total = seen[0] + seen[1]
    prior = CORPUS_WEIGHT * total
    shared = (F.col("toxic") + F.col("ordinary") + prior * F.col("corpus") / max(1, in_corpus)) / (total + prior)

    def share(count: str, size: int) -> Column:
        expected = size * shared
        more = F.col(count) - expected
        smoothed = expected + F.signum(more) * F.greatest(F.abs(more) - DISCOUNT * F.sqrt(expected + 1), F.lit(0.0))
        return F.log((smoothed + 0.01) / (expected + 0.01))

    return share("toxic", seen[1]) - share("ordinary", seen[0])


def texts_with_words(texts: DataFrame) -> DataFrame:
    """In how many of ``texts`` (group, text) each word occurs, by group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = batch.column(0).to_numpy(zero_copy_only=False)
            for first, column in parts(batch.column(1)):
                words, starts = hashed_words(column, SIGNS)
                text = np.repeat(np.arange(len(column)), np.diff(starts))
                once = np.unique(mix(words + text.astype(U64)), return_index=True)[1]
                found = pd.DataFrame({"group": group[first + text[once]].astype("i4"), "word": words[once].view("i8")})
                found = found.groupby(["group", "word"], as_index=False).agg(n=("word", "size"))
                yield pa.RecordBatch.from_pandas(found, preserve_index=False)

    found = texts.mapInArrow(run, "group int, word long, n long")
    return found.groupBy("group", "word").agg(F.sum("n").alias("n"))


def fit_curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and level of the logistic curve that gives ``toxic`` from ``evidence``, lightly held towards 0."""
    x, at = np.column_stack([evidence, np.ones(len(evidence))]), np.zeros(2)
    weight = np.where(toxic == 1, 0.5 / max(1, (toxic == 1).sum()), 0.5 / max(1, (toxic == 0).sum()))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -50, 50)))
        slope = x.T @ (weight * (p - toxic)) + 1e-6 * at
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        at = at - np.linalg.solve(bend, slope)
    return float(at[0]), float(at[1])


def fit(docs: DataFrame, labels: DataFrame, max_documents: int = 8_000) -> ClassModels | None:
    """Models from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic), or None without both classes.

    Three of four labelled documents give counts. Of the others, the
    ``max_documents`` of each class with the lowest hash of their id set the
    curve. The frequencies of the corpus come from all of ``docs``. Only words
    that tell the classes apart leave Spark.
    """
    spark = docs.sparkSession
    by_class = labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    for_curve = F.pmod(F.xxhash64(F.lit("curve"), "doc_id"), F.lit(4)) == 0
    texts = docs.select("doc_id", "text")
    # Copies go while rows are only hashes. Labels grow with the corpus, so texts and labels meet by shuffling at every size.
    prints = [F.xxhash64("text").alias("a"), F.xxhash64(F.lit("second"), "text").alias("b")]
    once = docs.select("doc_id", *prints).join(by_class.filter(~for_curve).hint("merge"), "doc_id")
    once = once.groupBy("toxic", "a", "b").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "toxic")
    counted = texts.join(once.hint("merge"), "doc_id").groupBy("doc_id", "toxic").agg(F.first("text").alias("text")).select("toxic", "text")
    found = saved(texts_with_words(counted), "labelled-words")
    seen = {r["group"]: r["n"] for r in found.groupBy("group").agg(F.sum("n").alias("n")).collect()}
    if len(seen) < 2:
        return None
    by_group = [F.sum(F.when(F.col("group") == c, F.col("n")).otherwise(0)).alias(name) for c, name in ((1, "toxic"), (0, "ordinary"))]
    frequent = found.groupBy("word").agg(*by_group).filter(F.col("toxic") + F.col("ordinary") >= DISCOUNT)
    corpus = saved(texts_with_words(docs.select(F.lit(0).alias("group"), "text")).select("word", F.col("n").alias("corpus")), "corpus-words")
    ratio = log_ratio(seen, corpus.agg(F.sum("corpus")).first()[0])
    telling = frequent.join(corpus, "word").select("word", ratio.alias("ratio")).filter("ratio != 0").toPandas()
    words = telling["word"].to_numpy("i8").view(U64)
    order = np.argsort(words)
    models = ClassModels(words[order], np.append(telling["ratio"].to_numpy("f8")[order], 0))
    fitted = spark.sparkContext.broadcast(models)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence = pa.array(fitted.value.evidence(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), evidence], ["toxic", "x"])

    chosen = [by_class.filter(for_curve & (F.col("toxic") == c)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents) for c in (0, 1)]
    chosen = spark.createDataFrame(
        [tuple(r) for part in chosen for r in part.select("doc_id", "toxic").collect()], "doc_id long, toxic int"
    )
    curve = texts.join(F.broadcast(chosen), "doc_id").select("toxic", "text").mapInArrow(weigh, "toxic int, x double").toPandas()
    if curve["toxic"].nunique() == 2:
        models.slope, models.level = fit_curve(curve["x"].to_numpy(), curve["toxic"].to_numpy())
    return models


def is_held_out(doc_id: Column) -> Column:
    """The third of all ids that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_score(docs: DataFrame, labels: DataFrame, max_documents: int = 8_000) -> Callable[[Column], Column]:
    """A function that gives each text its probability (0 to 1) of being toxic, learnt by :func:`fit`.

    Only labels of documents that aren't held out are learnt from; of
    conflicting labels, toxic counts. A null or empty text gets the score of no
    evidence. Without labels of both classes every score is 0.
    """
    small_batches(docs.sparkSession)
    models = docs.sparkSession.sparkContext.broadcast(
        fit(docs, labels.filter(~is_held_out(F.col("doc_id"))), max_documents)
    )

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(models.value.score(text) if models.value else np.zeros(len(text)))

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, max_documents: int = 8_000) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, held_out, score and predicted (1 from ``threshold`` on)."""
    score = toxicity_score(docs, labels, max_documents)
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        score(F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, max_documents: int = 8_000) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below ``threshold``."""
    return docs.filter(toxicity_score(docs, labels, max_documents)(F.col("text")) < threshold)
