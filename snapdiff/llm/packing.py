"""Packing tokenised documents into sequences of fixed length, improved by local search.

Documents are cut into pieces of at most one sequence. Pieces are dealt evenly
into cells of some thousands; each cell is packed by best fit and then
improved: moving a piece, or exchanging one or two pieces for another, between
underfull sequences makes full ones fuller until the emptiest run empty.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from snapdiff.llm.text import small_batches
from snapdiff.session import saved

PIECES_PER_CELL = 16_384
#: Letters that lower-case and normalise one by one, and any ending of ASCII signs.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-;=?@\[-`{}~]*)")
MOST_WORDS = 100_000


class WordTokens(dict):
    """The token ids, as little-endian unsigned 32-bit numbers, of words between spaces or line ends.

    The tokenizer never joins text across white space, so a text's ids are
    those of its words in order. Most words are letters followed by signs,
    which it splits there; their letters go straight to its merge model.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.stems, self.endings = tokenizer, {}, {"": b""}
        self.letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def stem(self, word: str) -> bytes:
        shown = word if word.isascii() else self.letters.pre_tokenize_str(word)[0][0]
        return array("I", [t.id for t in self.tokenizer.model.tokenize(shown)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        if plain := PLAIN_WORD.fullmatch(word):
            stem, ending = plain[1].lower(), plain[2]
            if (ids := self.stems.get(stem)) is None:
                ids = self.stems[stem] = self.stem(stem)
            if ending not in self.endings:
                self.endings[ending] = self.whole(ending)
            ids += self.endings[ending]
        else:
            ids = self.whole(word)
        self[word] = ids
        return ids

    def text(self, text: str) -> bytes:
        if len(self) > MOST_WORDS:
            self.clear()
        if len(self.stems) > MOST_WORDS:
            self.stems.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_tokens(model: str) -> WordTokens:
    return WordTokens(Tokenizer.from_str(model))


def token_pieces(
    docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 1, with_ids: bool = True
) -> DataFrame:
    """The token ids of ``docs`` (doc_id, text), cut every ``length`` tokens.

    Gives per piece doc_id, piece (from 0), start, length, ids_crc32 and, if
    ``with_ids``, the ids. ``end_id`` follows each document's own ids; a null
    or empty text is that id alone. ``tokenizer`` is the path of a lower-casing
    word tokenizer's file, read on the driver.
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    end = array("I", [end_id]).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(model.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                rows = []
                part = batch.slice(first, 512)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = words.text(text or "") + end
                    for piece, at in enumerate(range(0, len(ids), 4 * length)):
                        own = ids[at:at + 4 * length]
                        row = (doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own))
                        rows.append((*row, np.frombuffer(own, "<u4").astype("i4")) if with_ids else row)
                names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: longest first, each into the fullest bin that holds it."""
    bins, rooms, opened = np.empty(len(lengths), "i8"), [], 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        at = bisect_left(rooms, (size, -1))
        room, number = rooms.pop(at) if at < len(rooms) else (capacity, opened)
        opened += number == opened
        bins[i] = number
        if room > size:
            insort(rooms, (room - size, number))
    return bins


def improve(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Empty the emptiest bins into other underfull ones while the sum of squared fills rises.

    A step moves one item out of the emptiest bin, or exchanges one or two of
    its items for a shorter one elsewhere. A bin without a step waits until the
    others have none either, then all are tried again. It ends when the bins are
    as few as the total length needs, or no step is left.
    """
    bins, least = bins.copy(), ceil(lengths.sum() / capacity)
    fill = np.bincount(bins, lengths, minlength=len(bins) and bins.max() + 1).astype("i8")
    stuck, changed = np.zeros(len(fill), bool), False
    while np.count_nonzero(fill) > least:
        open_bins = np.flatnonzero((fill > 0) & ~stuck)
        if not len(open_bins):
            if not changed:
                break
            stuck[:], changed = False, False
            continue
        source = open_bins[np.argmin(fill[open_bins])]
        if _step(lengths, bins, fill, source, capacity):
            changed = True
        else:
            stuck[source] = True
    return np.unique(bins, return_inverse=True)[1] if len(bins) else bins


def _step(lengths: np.ndarray, bins: np.ndarray, fill: np.ndarray, source: int, capacity: int) -> bool:
    room = capacity - fill
    own = np.flatnonzero(bins == source)
    own = own[np.argsort(-lengths[own], kind="stable")]
    room[source] = -1
    targets = np.flatnonzero((room > 0) & (fill >= fill[source]))
    for item in own:
        fits = targets[room[targets] >= lengths[item]]
        if len(fits):
            target = fits[np.argmin(room[fits])]
            bins[item] = target
            fill[target] += lengths[item]
            fill[source] -= lengths[item]
            return True
    others = np.flatnonzero(np.isin(bins, targets))
    if not len(others):
        return False
    # Items of equal length are alike, and a bin holds few different lengths.
    kinds, first, count = np.unique(lengths[own], return_index=True, return_counts=True)
    a, b = np.triu_indices(len(kinds))
    twice = (a < b) | (count[a] > 1)
    a, b = a[twice], b[twice]
    pairs = np.column_stack([own[first[a]], own[first[b] + (a == b)]])
    for given in (own[first][:, None], pairs):
        total = lengths[given].sum(axis=1)
        order = np.argsort(total, kind="stable")
        most = np.searchsorted(total[order], lengths[others] + room[bins[others]], "right") - 1
        gain = np.where(most >= 0, total[order][most] - lengths[others], 0) if len(total) else np.zeros(1)
        if gain.max() > 0:
            best = np.argmax(gain)
            taken, more = others[best], gain[best]
            target = bins[taken]
            bins[given[order[most[best]]]], bins[taken] = target, source
            fill[target] += more
            fill[source] -= more
            return True
    return False


def pack_sequences(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` (with a ``length`` of 1 to ``capacity``) with a sequence_id and a gapless offset in it.

    Reads ``pieces`` twice, so give it a stored table. Repeated rows are packed
    like others; an empty table gives an empty result.
    """
    cells = ceil(max(1, pieces.count()) / PIECES_PER_CELL)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def pack(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell = pd.concat(list(parts) or [pd.DataFrame({"length": []})], ignore_index=True)
        if len(cell):
            lengths = cell["length"].to_numpy("i8")
            bins = improve(lengths, best_fit(lengths, capacity), capacity)
            cell["sequence_id"] = bins + (TaskContext.get().partitionId() << 32)
            cell["offset"] = cell.groupby("sequence_id")["length"].cumsum() - cell["length"]
            yield cell

    return pieces.repartition(cells).mapInPandas(pack, schema + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Where the tokens of each document of ``docs`` (doc_id, text) go in sequences of ``capacity``.

    Gives per piece doc_id, piece, start, length, ids_crc32, sequence_id and
    offset. Only documents longer than a sequence are cut. The tokenizer's
    file is by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR. The
    ids themselves come from :func:`token_pieces`, joined on doc_id and piece.
    """
    small_batches(docs.sparkSession)
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_sequences(saved(token_pieces(docs, tokenizer, capacity, end_id, with_ids=False), "pieces"), capacity)
