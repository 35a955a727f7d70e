"""Quality rules for texts, the last of them the perplexity under a language model of the corpus itself.

The model is an interpolated modified Kneser-Ney model of word pairs. Spark
counts words and pairs over all texts. Words seen more than once form the
vocabulary, those seen once the class of unknown words. Every pair counts.
Those that make up at least a given share of the corpus, at most 1 / share of
them, lie in a sorted array that every task searches. A pair that isn't there
is taken as seen once at first; Spark then brings all occurrences of each such
pair together, counts them and corrects the figures of their texts. Pairs travel
between tasks as compressed sorted runs, which take a third of the room of rows.

A text fails if its perplexity lies outside the band of its language: above it
are random words, below it endless repetition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.llm.text import SPACE, small_batches
from snapdiff.llm.words import AS_WRITTEN, U64, WHITE, hashed_words, mix, parts
from snapdiff.session import brief_shuffles, saved

#: Least share of all pairs that a pair has which every task holds.
PAIR_SHARE = 2e-7
#: Corrections are whole numbers of this size, whose sum doesn't depend on their order.
UNIT = 2.0 ** -32
#: How many different keys a task counts before it hands its counts on.
MOST_HELD = 2_000_000
#: How many words of the corpus there are for each piece that pairs are dealt into, and the most pieces.
PER_PIECE, MOST_PIECES = 3_000_000, 65_535
#: Sorted keys and their counts, packed; rows of the piece ``ASIDE`` hold something else than the others.
PACKED, ASIDE = "piece long, pieces long, size long, keys binary, n binary", -1
#: The lower half of a key.
LOW = 0xFFFFFFFF
SYMBOLS = "#*$%&|<>"


def places(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key stands in ``sorted_keys``, or -1."""
    found = np.full(len(keys), -1, "i8")
    if len(sorted_keys):
        # Looked up in order, near keys share what the processor has cached.
        order = np.argsort(keys)
        at = np.searchsorted(sorted_keys, keys[order])
        same = sorted_keys[np.minimum(at, len(sorted_keys) - 1)] == keys[order]
        found[order[same]] = at[same]
    return found


@dataclass
class PairModel:
    """Log-probabilities of words after words, in arrays sorted by hash.

    ``words`` are the vocabulary's hashes; word i is number i + 1, and number 0
    is any other word. ``alone`` has the log-probability of each number without
    a word before it, ``backoff`` the log of what pairs starting with it leave
    over; its last entry is for the start of a text. ``pairs`` are
    ``first << 32 | second``, with their log-probabilities in ``joint``.
    ``followed`` tells how often a word comes after each number, ``others`` how
    many words number 0 stands for, ``taken`` what the discount takes off counts
    of 1, 2 and more, and ``pieces`` into how many parts the pairs are dealt.
    """

    words: np.ndarray
    alone: np.ndarray
    backoff: np.ndarray
    pairs: np.ndarray
    joint: np.ndarray
    followed: np.ndarray
    others: int
    taken: list[float]
    pieces: int

    def left(self, n: np.ndarray) -> np.ndarray:
        return discounted(n, self.taken)

    def after(self, pairs: np.ndarray, left: np.ndarray | float) -> np.ndarray:
        """Log-probability of each pair's second word after its first, if the discount leaves ``left`` of its count."""
        first, second = pairs >> 32, pairs & LOW
        own = left / np.maximum(self.followed[first], 1) / np.where(second == 0, self.others, 1)
        return np.log(own + np.exp(self.backoff[first].astype("f8") + self.alone[second]))

    def log_probabilities(self, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each of the hashed ``words`` after the one before it, and without it; texts begin at ``starts``.

        The third array has the pairs that aren't held, which count as seen once, and -1 for all others.
        """
        pairs = word_pairs(self.words, words, starts)
        at = places(self.pairs, pairs)
        after, missing = np.append(self.joint, 0)[at].astype("f8"), at < 0
        after[missing] = self.after(pairs[missing], 1 - self.taken[0])
        return after, self.alone[pairs & LOW], np.where(missing, pairs, -1)


def word_pairs(vocabulary: np.ndarray, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each word's number together with that of the word before it, or of a text's start."""
    number = places(vocabulary, words) + 1
    before = np.append(0, number[:-1])[:len(number)]
    before[starts[:-1][np.diff(starts) > 0]] = len(vocabulary) + 1
    return before << 32 | number


def pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed with their lowest bytes first, then the next ones, and so on."""
    return pa.compress(numbers.astype("i8").view("u1").reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, size: int) -> np.ndarray:
    """The ``size`` numbers that :func:`pack` was given."""
    by_place = np.frombuffer(pa.decompress(data, 8 * size, codec="zstd"), "u1").reshape(8, size)
    return np.ascontiguousarray(by_place.T).view("i8").ravel()


def shift(keys: np.ndarray) -> np.ndarray:
    """A number from the upper half of each key, which spreads equal lower halves over the pieces."""
    return (mix((keys >> 32).view(U64)) >> U64(32)).astype("i8")


def runs(keys: np.ndarray, values: np.ndarray, pieces: int) -> pa.RecordBatch:
    """Sorted ``keys`` with their values, dealt into ``pieces`` and packed into a row for each.

    The piece is a remainder of the key's lower half. The row holds the quotient
    alone, so that keys take no more room in many pieces than in one.
    """
    low = keys & LOW
    piece = ((low + shift(keys)) % pieces).astype("u2")
    order = np.argsort(piece, kind="stable")
    ends = np.cumsum(np.bincount(piece, minlength=pieces))
    short = keys - low + low // pieces
    rows = [(i, order[a:b]) for i, (a, b) in enumerate(zip([0, *ends], ends)) if a < b]
    return packed_rows([(i, short[own], values[own]) for i, own in rows], pieces)


def packed_rows(rows: list[tuple[int, np.ndarray, np.ndarray]], pieces: int = 1) -> pa.RecordBatch:
    columns = [
        pa.array([i for i, *_ in rows], pa.int64()), pa.array([pieces] * len(rows), pa.int64()),
        pa.array([len(keys) for _, keys, _ in rows], pa.int64()),
        pa.array([pack(np.diff(keys, prepend=0)) for _, keys, _ in rows], pa.binary()),
        pa.array([pack(values) for *_, values in rows], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["piece", "pieces", "size", "keys", "n"])


def unpacked(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The keys and values of each packed row."""
    for piece, pieces, size, short, values in zip(*(rows.column(x).to_pylist() for x in ("piece", "pieces", "size", "keys", "n"))):
        keys = np.cumsum(unpack(short, size))
        quotient = keys & LOW
        yield keys - quotient + quotient * pieces + (piece - shift(keys)) % pieces, unpack(values, size)


def summed(found: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Each different key once, in order, with the sum of its counts."""
    every, counts = (np.concatenate(x) for x in zip((np.empty(0, "i8"), np.empty(0, "i8")), *found))
    order = np.argsort(every, kind="stable")
    every = every[order]
    first = np.flatnonzero(np.append(True, every[1:] != every[:-1])[:len(every)])
    return every[first], np.add.reduceat(counts[order], first) if len(first) else counts


def counted(texts: DataFrame, keys: Callable[..., np.ndarray], pieces: int) -> DataFrame:
    """How often each of ``keys(words, starts)`` occurs in parts of ``texts`` (text), as packed rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        pending = 0
        for batch in batches:
            for _, column in parts(batch.column(0)):
                held.append(np.unique(keys(*hashed_words(column, WHITE, AS_WRITTEN)).view("i8"), return_counts=True))
                pending += len(held[-1][0])
                if pending > MOST_HELD:
                    held = [summed(held)]
                    pending = 0
                    if len(held[0][0]) > MOST_HELD:
                        yield runs(*held.pop(), pieces)
        if held:
            yield runs(*summed(held), pieces)

    return texts.select(F.col("text").cast("string")).mapInArrow(run, PACKED)


def by_sum(packed: DataFrame, work: Callable[..., pa.RecordBatch], schema: str = PACKED) -> DataFrame:
    """What ``work(keys, counts)`` makes of the summed counts of each piece."""
    return packed.groupBy("piece").applyInArrow(lambda rows: pa.Table.from_batches([work(*summed(unpacked(rows)))]), schema)


def discounts(of_counts: dict[int, int]) -> list[float]:
    """What modified Kneser-Ney takes off counts of 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    one, two, three, four = (of_counts.get(i, 0) for i in (1, 2, 3, 4))
    if not (one and two and three):
        return [0.5, 0.75, 1.0]
    y = one / (one + 2 * two)
    estimates = (1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three)
    return [min(max(d, 0.05), i - 0.05) for i, d in enumerate(estimates, 1)]


def discounted(n: np.ndarray, taken: list[float]) -> np.ndarray:
    """What the discount leaves of each count."""
    return n - np.take(taken, np.minimum(n, 3) - 1)


def fit_pairs(texts: DataFrame, word_share: float = 0, pair_share: float = PAIR_SHARE) -> tuple[PairModel, DataFrame]:
    """The model of ``texts`` (text), and the pairs below ``pair_share`` that it doesn't hold.

    Those come as key, n and left, what the discount leaves of n; they are
    counted again when they are read. Words below ``word_share`` count as
    unknown, like those seen once.
    """
    spark = texts.sparkSession
    pieces = min(int(spark.conf.get("spark.sql.shuffle.partitions")), MOST_PIECES)

    def seen_again(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        often = n > 1
        return packed_rows([(0, keys[often], n[often]), (ASIDE, np.zeros(1, "i8"), np.array([(~often).sum()]))])

    words = by_sum(counted(texts, lambda words, starts: words, pieces), seen_again).toArrow()
    aside = pc.equal(words["piece"], ASIDE)
    once = sum(int(n[0]) for _, n in unpacked(words.filter(aside)))
    known, n = summed(unpacked(words.filter(pc.invert(aside))))
    total = int(n.sum()) + once
    frequent = n >= word_share * total
    others = once + int((~frequent).sum())
    known = np.sort(known[frequent].view(U64))
    vocabulary = spark.sparkContext.broadcast(known)
    pieces = min(max(pieces, -(-total // PER_PIECE)), MOST_PIECES)
    pairs = counted(texts, lambda words, starts: word_pairs(vocabulary.value, words, starts), pieces)

    def figures(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        # Per first word how many pairs were seen 1, 2, 3, 4 and more times, and the sum of the last; per second word its pairs.
        first, one, many = keys >> 32, np.ones(len(keys), "i8"), n > 4
        every = summed([(np.minimum(n, 5) << 32 | first, one), (6 << 32 | first[many], n[many]), (keys & LOW, one)])
        held = n >= pair_share * total
        return pa.concat_batches([runs(*every, pieces), packed_rows([(ASIDE, keys[held], n[held])])])

    found = saved(by_sum(pairs, figures), "pair-figures")
    vocabulary.unpersist()
    keys, values = summed(unpacked(by_sum(found.filter(F.col("piece") != ASIDE), lambda *x: packed_rows([(0, *x)])).toArrow()))
    size = len(known) + 2
    contexts, *seen, rest = (np.zeros(size) for _ in range(7))
    for kind, column in enumerate((contexts, *seen, rest)):
        own = keys >> 32 == kind
        column[keys[own] & LOW] = values[own]
    taken = discounts({i: int(x.sum()) for i, x in enumerate(seen[:4], 1)})
    sums = seen[0] + 2 * seen[1] + 3 * seen[2] + 4 * seen[3] + rest
    left_over = taken[0] * seen[0] + taken[1] * seen[1] + taken[2] * (seen[2] + seen[3] + seen[4])

    contexts = contexts[:-1]
    # The class of other words stands for so many words, each of which was seen in a context or more.
    contexts[0] = max(contexts[0], others)
    lower = discounts(dict(enumerate(np.bincount(np.minimum(contexts[1:], 5).astype("i8"), minlength=5).tolist())))
    less = np.where(contexts == 0, 0, np.take([0, *lower], np.minimum(contexts, 3).astype("i8")))
    spread = (less.sum() + 1) / (contexts.sum() + 1)
    of_types = np.append(others + 1, np.ones(len(known)))
    alone = (contexts - less) / (contexts.sum() + 1) + spread * of_types / of_types.sum()
    each = np.log(of_types)

    backoff = np.where(sums > 0, left_over / np.maximum(sums, 1), 1)
    model = PairModel(
        known, np.log(alone) - each, np.log(np.maximum(backoff, 1e-12)),
        np.empty(0, "i8"), np.empty(0, "f4"), sums, others + 1, taken, pieces,
    )
    model.pairs, n = summed(unpacked(found.filter(F.col("piece") == ASIDE).toArrow()))
    model.joint = model.after(model.pairs, model.left(n)).astype("f4")
    model.alone, model.backoff, model.followed = (x.astype("f4") for x in (model.alone, model.backoff, model.followed))

    def not_held(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        rare = n < pair_share * total
        return pa.RecordBatch.from_arrays([pa.array(x[rare]) for x in (keys, n, discounted(n, taken))], ["key", "n", "left"])

    return model, by_sum(pairs, not_held, "key long, n long, left double")


def repeated_words(words: np.ndarray, starts: np.ndarray, length: int = 3) -> np.ndarray:
    """Which words lie in a run of ``length`` words that their text holds more than once."""
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    covered = np.zeros(len(words), bool)
    last = len(words) - length + 1
    if last < 1:
        return covered
    runs = mix(text[:last].astype(U64))
    for i in range(length):
        runs = mix(runs + words[i:last + i])
    inside = np.flatnonzero(text[:last] == text[length - 1:])
    _, run, times = np.unique(runs[inside], return_inverse=True, return_counts=True)
    first = inside[times[run] > 1]
    for i in range(length):
        covered[first + i] = True
    return covered


def text_figures(docs: DataFrame, model: PairModel) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang): the counts that the rules need and the text's log-perplexity.

    ``model`` is what :func:`fit_pairs` gives for the same texts. Pairs that it
    doesn't hold go to the piece of their hash together with their text's row,
    so that each piece sees all occurrences of its pairs and can count them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["row", "doc_id", "lang", "word_chars", "n_symbols", "n_dup_lines", "n_words", "n_repeat_words", "log_perplexity", "log_alone"]
    kinds = "row long, doc_id long, lang string, " + ", ".join(f"{x} long" for x in names[3:-2]) + ", log_perplexity double, log_alone double"

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def rare_pairs() -> pa.RecordBatch:
            pairs, rows = (np.concatenate(x) for x in zip(*held))
            held.clear()
            order = np.argsort(pairs)
            base = rows.min(initial=1 << 62)
            packed = runs(pairs[order], rows[order] - base, shared.value.pieces)
            return wide(packed.num_rows, {"row": pa.array(np.full(packed.num_rows, base)), **dict(zip(packed.schema.names, packed.columns))})

        pending = 0
        for batch in batches:
            for at, column in parts(batch.column(6)):
                words, starts = hashed_words(column, WHITE, AS_WRITTEN)
                n_words = np.diff(starts)

                def per_text(values: np.ndarray) -> np.ndarray:
                    total = np.append(0, np.cumsum(values, dtype="f8"))
                    return total[starts[1:]] - total[starts[:-1]]

                *logs, rare = shared.value.log_probabilities(words, starts)
                after, alone = (-per_text(x) / np.maximum(n_words, 1) for x in logs)
                own = [batch.column(i).slice(at, len(column)) for i in range(6)]
                rows = own[0].to_numpy()
                held.append((rare[rare >= 0], np.repeat(rows, n_words)[rare >= 0]))
                pending += len(held[-1][0])
                figures = [*own, pa.array(n_words), pa.array(per_text(repeated_words(words, starts)).astype("i8")), pa.array(after), pa.array(alone)]
                yield wide(len(column), {"piece": pa.array(rows % shared.value.pieces), **dict(zip(names, figures))})
                if pending > MOST_HELD:
                    yield rare_pairs()
                    pending = 0
        if held:
            yield rare_pairs()

    def wide(size: int, columns: dict[str, pa.Array]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([columns[x.name] if x.name in columns else pa.nulls(size, x.type) for x in sent], schema=sent)

    def corrected(rows: pa.Table) -> pa.Table:
        """The texts' figures as they are, and packed by text what the counts of rare pairs add to them."""
        packed = pc.is_valid(rows["keys"])
        figures, rows = rows.filter(pc.invert(packed)), rows.filter(packed)
        found = [(keys, base + own) for base, (keys, own) in zip(rows["row"].to_pylist(), unpacked(rows))]
        pairs, texts = (np.concatenate(x) for x in zip((np.empty(0, "i8"), np.empty(0, "i8")), *found))
        pairs, pair, n = np.unique(pairs, return_inverse=True, return_counts=True)
        more = shared.value.after(pairs, shared.value.left(n)) - shared.value.after(pairs, shared.value.left(np.ones_like(n)))
        often = n[pair] > 1
        # Fewer pieces than of pairs, since each of those has something for most texts.
        added = runs(*summed([(texts[often], np.rint(more / UNIT).astype("i8")[pair[often]])]), shared.value.pieces // 4 + 1)
        return pa.concat_tables([figures, pa.Table.from_batches([wide(added.num_rows, dict(zip(added.schema.names, added.columns)))])])

    def per_row(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["row", "more"])

    types = {"long": pa.int64(), "string": pa.string(), "double": pa.float64(), "binary": pa.binary()}
    sent = pa.schema([(name, types[kind]) for name, kind in (x.split() for x in f"{PACKED}, {kinds}".split(", "))])
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACE, "")) > 0)
    found = saved(docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"),
        F.length(F.translate(text, SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"), text.alias("text"),
    ).mapInArrow(measure, f"{PACKED}, {kinds}").groupBy("piece").applyInArrow(corrected, f"{PACKED}, {kinds}"), "text-pairs")
    more = by_sum(found.filter("keys is not null").select("piece", "pieces", "size", "keys", "n"), per_row, "row long, more long")
    corrected_log = F.col("log_perplexity") - F.coalesce(F.col("more") * UNIT / F.col("n_words"), F.lit(0.0))
    return found.filter("keys is null").select(names).join(more, "row", "left").withColumn("log_perplexity", corrected_log).drop("row", "more")


def quality_rules(
    docs: DataFrame, least_words: int = 50, most_repeated: int = 50,
    below: float = 0.12, above: float = 0.13, above_pairs: float = 0.2,
    word_share: float = 0, pair_share: float = PAIR_SHARE,
) -> DataFrame:
    """Which of ``docs`` (doc_id, text, lang) read like the rest of the corpus in their language.

    Gives per row doc_id, n_words, word_chars (code points in words), n_symbols
    (of ``#*$%&|<>``), n_dup_lines (lines with a word that equal an earlier
    one), n_repeat_words (words in runs of three that the text holds more than
    once), base_failed (fewer than ``least_words`` words, or more than
    ``most_repeated`` percent of them repeated), perplexity and kept.

    The bands are shares of a language's usual log-perplexity, taken over the
    different texts that pass the base rules. Copies of a document make its
    pairs of words likely, so the lower limit ``below`` rests on single words,
    weighed by how many different words they follow; ``above`` is the upper
    limit of the same figure, ``above_pairs`` that of the perplexity itself.

    A null or empty text has no words and fails. A null ``lang`` is a language
    of its own. Repeated rows are rows like others; an empty table gives an
    empty result.
    """
    small_batches(docs.sparkSession)
    with brief_shuffles(docs.sparkSession):
        model, _ = fit_pairs(docs, word_share, pair_share)
        figures = saved(text_figures(docs, model), "text-figures")
    figures = figures.withColumn(
        "base_failed", (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    )
    usual = figures.filter("not base_failed").select(
        "lang", "n_words", F.round("log_perplexity", 3).alias("after"), F.round("log_alone", 3).alias("alone")
    ).distinct().groupBy("lang").agg(
        F.percentile_approx("alone", 0.5).alias("usual_alone"), F.percentile_approx("after", 0.75).alias("usual_after")
    ).withColumnRenamed("lang", "of_lang")
    inside = F.col("log_alone").between((1 - below) * F.col("usual_alone"), (1 + above) * F.col("usual_alone"))
    inside &= F.col("log_perplexity") <= (1 + above_pairs) * F.col("usual_after")
    return figures.join(usual, F.col("lang").eqNullSafe(F.col("of_lang")), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"),
        F.exp("log_perplexity").alias("perplexity"), "lang",
    )


def drop_unreadable(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose doc_id :func:`quality_rules` keeps.

    Of rows that share a doc_id, all stay if one is kept; rows without one go.
    """
    kept = quality_rules(docs, **settings).filter("kept").select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].cast("long") == kept["doc_id"], "left_semi")
