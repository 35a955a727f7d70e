"""How the tokens of two tokenizers correspond, over a whole corpus.

Both tokenizers encode the same bytes, so their tokens can be laid side by
side. Where a token of either ends at the same byte, a group closes and the two
tokens are linked. Links are counted over all documents, which tells for each
token which one of the other vocabulary usually ends with it.

Of two linked tokens, one's bytes end with the other's. So the pairs that can
occur at all follow from the vocabularies, some hundred thousand however large
the corpus is. A minimal perfect hash numbers them: each task counts links in
one dense vector, vectors are summed as a tree, and a second pass aligns the
documents again and looks the counts up.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from snapdiff.llm.perfect_hash import PerfectHash
from snapdiff.llm.text import small_batches
from snapdiff.llm.words import U64, parts
from snapdiff.session import saved

#: A space or line end with the word after it; other white space stays inside.
CHUNK = re.compile(r"[ \n]\s*\S+(?:[^\S \n]\s*\S+)*")
#: How byte-level tokenizers cut a text before merging bytes.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECE_SPACE = "▁"
#: A task remembers so many chunks, of so many characters together, before it starts anew.
MOST_CHUNKS, MOST_LETTERS = 1_000_000, 20_000_000
SLICE = 4_096
FAN_IN = 64


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, and the other bytes, in
    order, for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


class Vocabularies:
    """Both tokenizers, the bytes of their tokens and the pairs of tokens that can end together."""

    def __init__(self, byte_level: str, pieces: bytes):
        model, letters = json.loads(byte_level)["model"], byte_letters()
        ids = {bytes(map(letters.__getitem__, token)): i for token, i in model["vocab"].items()}
        merged = [model["vocab"]["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the byte-level tokenizer's ids must follow the order of its merges")
        self.a = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ids, special_tokens={})
        self.a_bytes = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.a_bytes[i] = token
        self.b = SentencePieceProcessor(model_proto=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(name[3:5], 16)]) if self.b.is_byte(i)
            else b"" if self.b.is_control(i) or self.b.is_unknown(i)
            else name.replace(PIECE_SPACE, " ").encode()
            for i, name in enumerate(names)
        ]
        self.a_lengths, self.b_lengths = (np.array([*map(len, x)], "i8") for x in (self.a_bytes, self.b_bytes))
        #: Whether words can be encoded one by one: no piece joins a space or line end to what stands before.
        self.by_word = not any(re.search(f"[^{PIECE_SPACE}][{PIECE_SPACE}\n]|.\n", name, re.S) for name in names)

    def possible_pairs(self) -> np.ndarray:
        """Every pair of tokens of which one ends with the other, as a * 2**32 + b."""
        pairs: set[int] = set()
        for short, long, code in (
            (self.b_bytes, self.a_bytes, lambda long, short: long << 32 | short),
            (self.a_bytes, self.b_bytes, lambda long, short: short << 32 | long),
        ):
            ids = defaultdict(list)
            for i, token in enumerate(short):
                ids[token].append(i)
            for i, token in enumerate(long):
                pairs.update(code(i, j) for start in range(len(token)) for j in ids.get(token[start:], ()))
        return np.array(sorted(pairs), U64)

    def encode(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all ``chunks`` by either tokenizer, and how many each chunk has.

        A chunk starts with the space or line end before its word. One whose
        bytes a tokenizer doesn't give back has no ids.
        """
        written = [chunk.encode() for chunk in chunks]
        # White space at a text's end would join with the next chunk's, so such chunks are encoded alone.
        runs = chain.from_iterable(
            ["".join(run)] if in_a_row else run for in_a_row, run in groupby(chunks, lambda chunk: not chunk[-1].isspace())
        )
        a = np.array([*chain.from_iterable(map(self.a.encode_ordinary, runs))], "i8")
        ends = np.append(0, np.cumsum([*map(len, written)]))
        n_a = np.diff(np.searchsorted(np.cumsum(self.a_lengths[a]), ends, "right"))
        # The second tokenizer puts a space of its own first: it replaces the chunk's, or is dropped before a line end.
        lists = self.b.encode([chunk[chunk[0] == " ":] for chunk in chunks], num_threads=1)
        b, n_b = self.given_back([ids[chunk[0] != " ":] for ids, chunk in zip(lists, chunks)], self.b_bytes, written)
        return a[np.repeat(n_b > 0, n_a)], b, np.where(n_b > 0, n_a, 0), n_b

    @staticmethod
    def given_back(lists: list[list[int]], tokens: list[bytes], written: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array and how many each chunk has, without those of chunks whose bytes differ."""
        find = tokens.__getitem__
        lists = [ids if b"".join(map(find, ids)) == own else [] for ids, own in zip(lists, written)]
        counts = np.fromiter(map(len, lists), "i8", len(lists))
        return np.fromiter(chain.from_iterable(lists), "i8", counts.sum()), counts


class Chunks(dict):
    """Numbers of the chunks met so far, with what aligning each of them gave.

    A new chunk gets its number at once and is aligned with the other new ones
    of its batch. ``figures`` has a row for each chunk: whether both tokenizers
    give back its bytes, then its tokens of either kind and its links. With
    ``pairs``, the corpus's count of each pair and whether it is the highest of
    its second token, the sums of both follow, and ``groups`` holds the ids.
    """

    def __init__(self, vocabularies: Vocabularies, places: PerfectHash):
        self.vocabularies, self.places, self.pairs = vocabularies, places, None
        self.a_text = [[f"{i}{end}" for i in range(len(vocabularies.a_bytes))] for end in ",|"]
        self.b_text = [[f"{i}{end}" for i in range(len(vocabularies.b_bytes))] for end in ",;"]
        self.forget()

    def __missing__(self, chunk: str) -> int:
        self[chunk] = number = len(self)
        self.new.append(chunk)
        self.size += len(chunk)
        return number

    def forget(self) -> None:
        self.clear()
        self.size, self.new, self.groups = 0, [], []
        self.figures, self.links, self.owners = np.zeros((1 << 16, 6), "i8"), [], []

    def full(self) -> bool:
        return len(self) > MOST_CHUNKS or self.size > MOST_LETTERS

    def look_up(self, pairs: tuple[np.ndarray, np.ndarray] | None) -> None:
        """From now on sum these figures of pairs; what was learnt with others is forgotten."""
        if pairs is not self.pairs:
            self.pairs = pairs
            self.forget()

    def split(self, text: str) -> list[str]:
        text = f" {text}"
        body = text.rstrip()
        if not body or not self.vocabularies.by_word:
            return [text]
        chunks = CHUNK.findall(body)
        chunks[-1] += text[len(body):]
        return chunks

    def learn(self) -> None:
        known, chunks, self.new = self.vocabularies, self.new, []
        before = len(self) - len(chunks)
        while len(self.figures) < len(self):
            self.figures = np.concatenate([self.figures, np.zeros_like(self.figures)])
        a, b, n_a, n_b = known.encode(chunks)
        a_ends, b_ends = np.cumsum(known.a_lengths[a]), np.cumsum(known.b_lengths[b])
        _, a_last, b_last = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        links = self.places.find(a[a_last].astype(U64) << U64(32) | b[b_last].astype(U64))
        if (links < 0).any():
            raise ValueError("two tokens end together although neither ends with the other")
        owners = np.searchsorted(np.cumsum(n_a), a_last, "right")
        own = self.figures[before:len(self)]
        own[:, 0], own[:, 1], own[:, 2], own[:, 3] = n_a > 0, n_a, n_b, np.bincount(owners, minlength=len(chunks))
        if self.pairs is None:
            self.links.append(links)
            self.owners.append(owners + before)
            return
        for column, values in zip((4, 5), self.pairs):
            total = np.append(0, np.cumsum(values[links]))
            last = np.cumsum(own[:, 3])
            own[:, column] = total[last] - total[last - own[:, 3]]
        # Tokens in the order of their groups, the first tokenizer's before the second's.
        a_group, b_group = np.searchsorted(a_last, np.arange(len(a))), np.searchsorted(b_last, np.arange(len(b)))
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        ends = np.zeros(len(a) + len(b), bool)
        ends[a_last], ends[len(a) + b_last] = True, True
        shown = [self.a_text[end][i] for i, end in zip(a.tolist(), ends[:len(a)].tolist())]
        shown += [self.b_text[end][i] for i, end in zip(b.tolist(), ends[len(a):].tolist())]
        shown = [shown[i] for i in order.tolist()]
        stops = np.cumsum(n_a + n_b).tolist()
        self.groups += ["".join(shown[i:j]) for i, j in zip([0, *stops], stops)]

    def numbered(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The chunks of all texts, by number, and how many each text has: none if its bytes don't come back."""
        split = [self.split(text) if text else [] for text in texts]
        sizes = np.fromiter(map(len, split), "i8", len(split))
        chunks = np.fromiter(map(self.__getitem__, chain.from_iterable(split)), "i8", sizes.sum())
        if self.new:
            self.learn()
        valid = self.figures[chunks, 0] == 1
        if valid.all():
            return chunks, sizes
        text = np.repeat(np.arange(len(texts)), sizes)
        broken = np.zeros(len(texts), bool)
        broken[text[~valid]] = True
        return chunks[~broken[text]], np.where(broken, 0, sizes)

    def linked(self, times: np.ndarray) -> np.ndarray:
        """How often each pair is linked in ``times[i]`` copies of each chunk i."""
        if not self.links:
            return np.zeros(len(self.places), "i8")
        self.links, self.owners = ([np.concatenate(x)] for x in (self.links, self.owners))
        times = np.append(times, np.zeros(max(0, len(self) - len(times)), "i8"))
        return np.bincount(self.links[0], times[self.owners[0]], len(self.places)).astype("i8")


@lru_cache(maxsize=1)
def loaded(byte_level: str, pieces: bytes) -> Chunks:
    vocabularies = Vocabularies(byte_level, pieces)
    return Chunks(vocabularies, PerfectHash(vocabularies.possible_pairs()))


def summed(vectors: DataFrame, fan_in: int = FAN_IN) -> np.ndarray:
    """The sum of dense vectors given as rows (slice, source, counts), ``fan_in`` at a time."""

    def add(table: pa.Table) -> pa.Table:
        counts = np.stack([np.asarray(x) for x in table["counts"].to_numpy()]).sum(axis=0)
        return pa.table({"slice": table["slice"][:1], "source": table["source"][:1], "counts": pa.array([counts])})

    sources = (vectors.agg(F.max("source")).first()[0] or 0) + 1
    while True:
        vectors = vectors.withColumn("source", F.floor(F.col("source") / fan_in)).groupBy("slice", "source").applyInArrow(
            add, "slice long, source long, counts array<long>"
        )
        sources = -(-sources // fan_in)
        if sources == 1:
            found = vectors.toPandas().sort_values("slice")
            total = np.zeros((int(found["slice"].max()) + 1 if len(found) else 0, SLICE), "i8")
            for number, counts in zip(found["slice"], found["counts"]):
                total[number] = counts
            return total.ravel()


def shared_tokenizers(docs: DataFrame, byte_level: str | None, pieces: str | None) -> Broadcast:
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_level or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        first = file.read()
    with open(pieces or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return docs.sparkSession.sparkContext.broadcast((first, file.read()))


def count_links(docs: DataFrame, tokenizers: Broadcast, fan_in: int = FAN_IN) -> np.ndarray:
    """How often each possible pair of tokens is linked in ``docs`` (text), by its perfect hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = loaded(*tokenizers.value)
        chunks.look_up(None)
        vector = np.zeros(-(-len(chunks.places) // SLICE) * SLICE, "i8")
        times = np.zeros(0, "i8")
        for batch in batches:
            for _, column in parts(batch.column(0)):
                more = np.bincount(chunks.numbered(column.to_pylist())[0], minlength=len(chunks))
                more[:len(times)] += times
                times = more
                if chunks.full():
                    vector[:len(chunks.places)] += chunks.linked(times)
                    chunks.forget()
                    times = times[:0]
        vector[:len(chunks.places)] += chunks.linked(times)
        slices = vector.reshape(-1, SLICE)
        held = np.flatnonzero(slices.any(axis=1))
        source = np.full(len(held), TaskContext.get().partitionId(), "i8")
        yield pa.RecordBatch.from_arrays(
            [pa.array(held), pa.array(source), pa.array(list(slices[held]), pa.list_(pa.int64()))], ["slice", "source", "counts"]
        )

    vectors = docs.select(F.col("text").cast("string")).mapInArrow(count, "slice long, source long, counts array<long>")
    return summed(saved(vectors, "link-counts"), fan_in)


def token_links(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Each pair of tokens linked anywhere in ``docs`` (text): a_id, b_id and how many links hold it."""
    small_batches(docs.sparkSession)
    tokenizers = shared_tokenizers(docs, byte_level, pieces)
    keys, counts = loaded(*tokenizers.value).places.keys, count_links(docs, tokenizers)
    held = np.flatnonzero(counts)
    rows = [*zip((keys[held] >> U64(32)).tolist(), (keys[held] & U64(0xFFFFFFFF)).tolist(), counts[held].tolist())]
    return docs.sparkSession.createDataFrame(rows, "a_id long, b_id long, links long")


def align_tokens(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """The tokens of two tokenizers side by side, for each row of ``docs`` (doc_id, text).

    ``byte_level`` is the file of a byte-level tokenizer (A), ``pieces`` that of
    a sentencepiece model (B); by default two files in the folder TOKENIZER_DIR.
    Both encode the text after one space, without special tokens, whose names
    count as plain text. Gives per row doc_id, n_a and n_b (tokens), n_groups,
    n_links, n_best (links whose pair is the most frequent of its B token in
    all of ``docs``, ties included), count_sum (the links of each link's pair in
    all of ``docs``) and ``groups``: the ids, as in ``5,6|7;8|9,10``.

    A null or empty text, and one whose bytes either tokenizer doesn't give
    back, has no tokens: zeros and ''. Long texts are aligned whole. Repeated
    rows count like others; an empty table gives an empty result.
    """
    small_batches(docs.sparkSession)
    tokenizers = shared_tokenizers(docs, byte_level, pieces)
    counts = count_links(docs, tokenizers)
    keys = loaded(*tokenizers.value).places.keys
    counts = np.append(counts, np.zeros(max(0, len(keys) - len(counts)), "i8"))[:len(keys)]
    second = (keys & U64(0xFFFFFFFF)).astype("i8")
    highest = np.zeros(int(second.max(initial=0)) + 1, "i8")
    np.maximum.at(highest, second, counts)
    corpus = docs.sparkSession.sparkContext.broadcast(((counts == highest[second]).astype("i8"), counts))
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = loaded(*tokenizers.value)
        chunks.look_up(corpus.value)
        for batch in batches:
            for start, column in parts(batch.column(1)):
                found, sizes = chunks.numbered(column.to_pylist())
                stops = np.cumsum(sizes)
                total = np.concatenate([np.zeros((1, 5), "i8"), np.cumsum(chunks.figures[found, 1:], axis=0)])
                n_a, n_b, n_links, n_best, count_sum = map(pa.array, (total[stops] - total[stops - sizes]).T.copy())
                shown = [chunks.groups[i] for i in found.tolist()]
                groups = ["".join(shown[i:j])[:-1] for i, j in zip((stops - sizes).tolist(), stops.tolist())]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, len(column)), n_a, n_b, n_links, n_links, n_best, count_sum,
                    pa.array(groups, pa.string()),
                ], names)
                if chunks.full():
                    chunks.forget()

    schema = ", ".join(f"{name} long" for name in names[:-1]) + ", groups string"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(align, schema)
