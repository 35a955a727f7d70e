"""Perplexity rules, token alignment and importance resampling against brute-force versions, with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from snapdiff.llm.alignment import Vocabularies, align_tokens, count_links, loaded, shared_tokenizers, token_links
from snapdiff.llm.perfect_hash import PerfectHash
from snapdiff.llm.perplexity import drop_unreadable, fit_pairs, quality_rules, runs, summed, unpacked
from snapdiff.llm.resampling import draw_like, features, importance_ranks
from snapdiff.llm.words import AS_WRITTEN, WHITE, hashed_words
from snapdiff.session import brief_shuffles, checkpoint_root

#: Columns named like ones that the operators use inside.
SCHEMA = "doc_id long, text string, lang string, weight string, place string, groups int, `a.b` int"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    # Made-up words; the last texts hold unusual white space, signs and letters.
    pick = random.Random(7)
    words = ["".join(pick.choices("abcdeéghij", k=pick.randint(1, 7))) for _ in range(150)]
    texts = [" ".join(pick.choices(words, weights=range(150, 0, -1), k=pick.randint(5, 150))) for _ in range(80)]
    texts += [texts[0], texts[1].upper(), "\n".join([texts[2], texts[3], texts[2], " \t", ""]), "over and over " * 60]
    return texts + [
        None, "", " ", "\n", "a ", "\ta", " lead", "a\t b\r\nc;\r\n d ", "a▁b", "x\x00y z", "日本 語", "<|endoftext|> <s> x",
        "a\x1c b\x1d c", "don't we'll 's", "a\u0085 b\xa0c", "x\n\n\n  y   z\n", "🙂 👍🏽x", "A" * 3_000, "long words " * 20_000,
    ]


@pytest.fixture(scope="module")
def rows(texts):
    rows = [(i, text, ["en", "de", None][i % 3], "w", "p", 1, 2) for i, text in enumerate(texts)]
    return [*rows, rows[4], (None, "text without an id", "en", "w", "p", 1, 2)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 60, 20_000).astype("u8"))
    hashed = PerfectHash(keys)
    assert sorted(hashed.find(keys)) == list(range(len(keys)))
    others = np.setdiff1d(np.arange(1000, dtype="u8"), keys)
    assert (hashed.find(others) == -1).all()
    assert len(PerfectHash(keys[:0])) == 0 and list(PerfectHash(keys[:0]).find(keys[:2])) == [-1, -1]
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash(np.array([5, 5], "u8"))


def aligned(texts):
    """Both token sequences of each text, encoded whole and grouped byte by byte."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    known = Vocabularies(open(f"{folder}/byte_bpe_50k.json", encoding="utf-8").read(), second.serialized_model_proto())
    found = []
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        if not b"".join(known.a_bytes[i] for i in a) == b"".join(known.b_bytes[i] for i in b) == f" {text}".encode():
            a, b = [], []
        groups, links, own = [], [], ([], [])
        sizes, left = [0, 0], [a[::-1], b[::-1]]
        while left[0] or left[1]:
            side = int(sizes[1] < sizes[0] or sizes == [0, 0] and not left[0])
            own[side].append(left[side].pop())
            sizes[side] += len((known.a_bytes, known.b_bytes)[side][own[side][-1]])
            if sizes[0] == sizes[1]:
                groups.append("|".join(",".join(map(str, ids)) for ids in own))
                links.append((own[0][-1], own[1][-1]))
                own = ([], [])
        found.append((len(a), len(b), groups, links))
    return found


def test_tokens_align_as_whole_texts_do(docs, no_docs, rows):
    want = aligned([row[1] for row in rows])
    corpus = Counter(link for *_, links in want for link in links)
    highest = {}
    for (_, b), n in corpus.items():
        highest[b] = max(n, highest.get(b, 0))
    found = align_tokens(docs).collect()
    assert Counter(map(tuple, found)) == Counter(
        (row[0], n_a, n_b, len(groups), len(links), sum(corpus[x] == highest[x[1]] for x in links),
         sum(corpus[x] for x in links), ";".join(groups))
        for row, (n_a, n_b, groups, links) in zip(rows, want)
    )
    assert {(r.a_id, r.b_id): r.links for r in token_links(docs).collect()} == corpus
    assert align_tokens(no_docs).count() == 0 and token_links(no_docs).count() == 0


def test_count_vectors_sum_alike_in_any_tree(docs):
    tokenizers = shared_tokenizers(docs, None, None)
    flat, deep = count_links(docs, tokenizers), count_links(docs, tokenizers, fan_in=2)
    assert flat.sum() > 0 and (flat == deep).all()
    chunks = loaded(*tokenizers.value)
    chunks.forget()
    assert len(chunks) == 0


def test_importance_ranks(docs, no_docs, spark, rows):
    target = [(rows[5][1],), ("Abc abc déf",), (None,)]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    size, order = 50, 2

    def bag(text):
        words = word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + n]) for n in range(1, order + 1) for i in range(len(words) - n + 1)]
        return len(words), Counter(zlib.crc32(run.encode()) % size for run in runs)

    bags = [bag(row[1]) for row in rows]
    s, t = sum((b for _, b in bags), Counter()), sum((bag(x)[1] for x, in target), Counter())
    S, T = s.total(), t.total()
    gain = [math.floor(1000 * math.log((t[i] + 1) * (S + size) / ((s[i] + 1) * (T + size)))) for i in range(size)]
    want = []
    for (doc_id, *_), (n_words, counts) in zip(rows, bags):
        weight = sum(gain[i] * n for i, n in counts.items())
        drawn_by = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((drawn_by + 0.5) / 4294967296)))
        want.append([doc_id, counts.total(), weight, weight + noise, None, n_words >= 9])
    long_enough = sorted((x for x in want if x[5]), key=lambda x: (-x[3], -1 if x[0] is None else x[0]))
    for rank, x in enumerate(long_enough[:30 * len(long_enough) // 100], 1):
        x[4] = rank
    target = spark.createDataFrame(target, "text string")
    settings = {"percent": 30, "order": order, "buckets": size, "min_words": 9}
    found = importance_ranks(docs, target, **settings)
    assert Counter(map(tuple, found.collect())) == Counter(tuple(x[:5]) for x in want)
    drawn = draw_like(docs, target, **settings)
    assert drawn.columns == docs.columns
    ids = {x[0] for x in want if x[4]} - {None}
    assert Counter(r.doc_id for r in drawn.collect()) == Counter(row[0] for row in rows if row[0] in ids)
    assert importance_ranks(no_docs, target).count() == 0
    assert {r.weight for r in importance_ranks(docs, target.limit(0)).filter("n_features = 0").collect()} == {0}


def test_features_stay_within_their_text():
    text, bucket, n_words = features(pa.array(["one two", None, "three", "Four, five six"]), 3, 1_000)
    assert text.tolist() == [0, 0, 2, 3, 3, 3, 0, 3, 3, 3] and n_words.tolist() == [2, 0, 1, 3]
    assert bucket[6] == zlib.crc32(b"one two") % 1_000


def test_pair_model_is_a_distribution(docs, rows):
    model, rest = fit_pairs(docs, word_share=0.002, pair_share=0.0005)
    rest = rest.toPandas()
    pairs = np.append(model.pairs, rest["key"])
    joint = np.append(model.joint, model.after(rest["key"].to_numpy(), rest["left"].to_numpy()))
    words = [w for row in rows for w in re.findall(r"[^\x20\x09-\x0D]+", row[1] or "")]
    others = len({w for w in words if words.count(w) < max(2, 0.002 * len(words))}) if len(words) < 5_000 else None
    assert 0 < len(model.words) < len(set(words)) and 0 < len(model.pairs)
    types = np.append((len(set(words)) - len(model.words)) + 1, np.ones(len(model.words)))
    assert others is None or types[0] == others + 1
    assert np.isclose((np.exp(model.alone.astype("f8")) * types).sum(), 1, atol=1e-4)
    for first in (0, 1, len(model.words), len(model.words) + 1):
        p = np.exp(model.backoff[first].astype("f8") + model.alone.astype("f8"))
        own = pairs >> 32 == first
        p[pairs[own] & 0xFFFFFFFF] = np.exp(joint[own].astype("f8"))
        assert np.isclose((p * types).sum(), 1, atol=1e-4)
    hashed, starts = hashed_words(pa.array(["", "zz " * 3]), WHITE, AS_WRITTEN)
    after, alone, _ = model.log_probabilities(hashed, starts)
    assert len(after) == len(alone) == 3 and (after < 0).all()


def test_rare_words_and_pairs_count_like_frequent_ones(spark, docs):
    # A share of 0 has every task hold all pairs, one of 2 none.
    held, some, joined = (
        quality_rules(docs, pair_share=share).select("doc_id", "n_words", "perplexity", "kept").toPandas()
        .sort_values(["doc_id", "n_words"]).reset_index(drop=True) for share in (0, 0.0005, 2)
    )
    for other in (some, joined):
        assert np.allclose(held["perplexity"], other["perplexity"], rtol=1e-5)
        assert (held["kept"] == other["kept"]).all()
    large = spark.createDataFrame([("often " * 600_000,), ("seldom",), ("seldom",), ("once",)], "text string")
    assert len(fit_pairs(large)[0].words) == 2


def test_rare_pairs_take_less_disk_than_their_texts(spark):
    # Made-up texts in which nearly every pair of words is new.
    pick = random.Random(5)
    texts = [" ".join(f"w{pick.randrange(20_000)}" for _ in range(1_000)) for _ in range(400)]
    docs = spark.createDataFrame([(i, text, "en") for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    folder = Path(checkpoint_root(spark).removeprefix("file:"), "snapdiff")
    before = set(folder.rglob("*.parquet"))
    assert quality_rules(docs).count() == 400
    assert sum(x.stat().st_size for x in set(folder.rglob("*.parquet")) - before) < sum(map(len, texts))


def test_packed_runs_keep_keys_and_counts():
    keys = np.unique(np.random.default_rng(4).integers(-1 << 63, (1 << 63) - 1, 5_000))
    keys = np.unique(np.append(keys, [-1 << 63, 0, (1 << 63) - 1]))
    n = np.arange(len(keys)) - 7
    packed = runs(keys, n, 9)
    assert packed.num_rows == 9 and runs(keys[:0], n[:0], 9).num_rows == 0
    found, counts = summed([*unpacked(packed), (keys[:2], n[:2])])
    assert (found == keys).all() and (counts[2:] == n[2:]).all() and (counts[:2] == 2 * n[:2]).all()


def test_shuffles_are_brief_only_inside(spark):
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    with brief_shuffles(spark):
        assert spark.conf.get(name) == "true"
    assert spark.conf.get(name, None) == before


def base_figures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(runs)
    covered = {i + j for i, run in enumerate(runs) if times[run] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed
    )


def test_quality_figures(docs, no_docs, rows):
    found = quality_rules(docs)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert Counter(map(tuple, found.select(columns).collect())) == Counter((row[0], *base_figures(row[1])) for row in rows)
    assert found.filter("base_failed and kept").count() == 0
    assert quality_rules(no_docs).count() == 0
    kept = drop_unreadable(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()


def test_only_unusual_texts_fall_outside_the_band(spark):
    # Made-up sentences of a small language, among them texts of random letters and of two words alone.
    pick = random.Random(11)
    words = ["".join(pick.choices("aeioulmnrst", k=pick.randint(2, 6))) for _ in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    clean = [" ".join(pick.choices(words, weights, k=pick.randint(80, 200))) for _ in range(400)]
    noise = ["".join(pick.choices("bcdfgxyz    ", k=900)) for _ in range(10)]
    dull = [" ".join(pick.choices(words[:2], k=150)) for _ in range(10)]
    table = [(i, text, "en") for i, text in enumerate([*clean, *clean[:1] * 300, *noise, *dull])]
    kept = {r.doc_id for r in quality_rules(spark.createDataFrame(table, "doc_id long, text string, lang string")).filter("kept").collect()}
    assert kept == set(range(700))
