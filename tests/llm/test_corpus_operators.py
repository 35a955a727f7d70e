"""The corpus operators against brute-force versions, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from snapdiff.llm.exact_dedup import RadixTrie, drop_exact_duplicates, exact_duplicates
from snapdiff.llm.line_dedup import drop_frequent_lines
from snapdiff.llm.mixing import draw_mixture, mix_documents
from snapdiff.llm.near_dedup import Shingles, drop_near_duplicates, near_duplicates, of_equal_length
from snapdiff.llm.neighbours import nearest_neighbours
from snapdiff.llm.packing import _step, best_fit, improve, pack_documents
from snapdiff.llm.passages import Neighbours, drop_repeated_passages, multikey_quicksort
from snapdiff.llm.pieces import by_piece
from snapdiff.llm.pseudonyms import Pseudonyms, check_digit, pseudonymise
from snapdiff.llm.sharding import best_fit_decreasing, placed_bins, shard_documents, with_shards
from snapdiff.llm.toxicity import drop_toxic, score_toxicity

LOWER = {k: k + 32 for k in range(65, 91)}
#: Columns named like ones that the operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, node string, `size` int, `a.b` int"


def invented(count: int, seed: int = 0) -> list[str]:
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdeéghij", k=pick.randint(1, 9))) for _ in range(400)]
    return [" ".join(pick.choices(words, k=pick.randint(1, 120))) for _ in range(count)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    pick, texts = random.Random(1), invented(60)
    for base in texts[:15]:
        words = base.split()
        for _ in range(3):
            near = list(words)
            near[pick.randrange(len(near))] = "changed"
            texts.append(" ".join(near))
        texts += [base.upper(), base]
    shared = "Shared line ;"
    texts += [f"{x}\n {shared.lower()}\t\n{x[::-1]}" for x in texts[20:35]] + [shared]
    texts += [None, "", "", " \n\t", "one", "one two", "é" * 900, "ab " * 400, "word " * 30_000]
    rows = [(i, x, pick.choice(["en", "de", None]), pick.choice(["a", "a", "b", None]), "n", 1, 2) for i, x in enumerate(texts)]
    return [*rows, rows[3]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, no_docs, rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[(text or "").translate(LOWER)].append(i)
    found = exact_duplicates(docs, "largest").collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == Counter(
        (i, max(ids), len(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    )
    assert Counter(r.doc_id for r in found if r.kept) == Counter(max(ids) for ids in groups.values())
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(min(ids) for ids in groups.values())
    assert exact_duplicates(no_docs).count() == 0


def test_exact_duplicates_lower_case_whole_texts(spark):
    """Only A-Z are lower-cased, and no text beyond ASCII is replaced character by character."""
    docs = spark.createDataFrame([(1, "ÄRGER Ab"), (2, "Ärger aB"), (3, "ärger ab"), (4, None), (5, "")], "doc_id long, text string")
    found = exact_duplicates(docs, "largest")
    assert "translate(" not in found._jdf.queryExecution().optimizedPlan().toString()
    digests = {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in found.collect()}
    expected = {1: (2, 2, "Ärger ab"), 2: (2, 2, "Ärger ab"), 3: (3, 1, "ärger ab"), 4: (5, 2, ""), 5: (5, 2, "")}
    assert digests == {i: (*x[:2], hashlib.sha256(x[2].encode()).hexdigest()) for i, x in expected.items()}


def test_trie_spills_subtrees_without_losing_copies():
    trie, counts, got = RadixTrie(min), Counter(), Counter()
    for i, word in enumerate(random.Random(2).choices(["", "a", "ab", "abc", "b", "bcd", "abd"], k=200)):
        trie.add(word.encode(), None, i, 1)
        counts[word.encode()] += 1
        if trie.held > 6:
            got.update({key: n for key, _, _, n in trie.spill(2)})
    got.update({key: n for key, _, _, n in trie.spill()})
    assert got == counts and trie.held == 0


def test_frequent_lines(docs, no_docs, rows):
    def key(line):
        return line.strip(" \t\n\v\f\r").translate(LOWER)

    distinct = set((i, text or "") for i, text, *_ in rows)
    held = Counter(k for _, text in distinct for k in {key(x) for x in text.split("\n")} if k)
    want = Counter()
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if held[key(x)] < 5]
        want[i, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    assert Counter(map(tuple, drop_frequent_lines(docs, min_docs=5, batches=5, fan_in=2).collect())) == want
    assert sum(n for *_, n in want) >= 16
    assert drop_frequent_lines(no_docs).count() == 0


def brute_components(rows, width, percent):
    sets = {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        whole = {tuple(words[k:k + width]) for k in range(len(words) - width + 1)}
        sets[i] = whole or ({tuple(words)} if words else set())
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (1, 50)])
def test_near_duplicates(docs, rows, width, percent):
    want = brute_components(rows, width, percent)
    found = near_duplicates(docs, width, percent).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want


def test_near_duplicates_leave_one_document_each(docs, no_docs, rows):
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {root for _, root in brute_components(rows, 5, 80).values()}
    assert near_duplicates(no_docs).count() == 0


def test_sketches_tell_long_texts_apart_and_never_overstate_their_distance():
    words = [f"w{i}" for i in range(9_000)]
    texts = [" ".join(words[a:b]) for a, b in ((0, 3_000), (100, 3_100), (5_000, 8_000), (0, 5_000))]
    sets = Shingles(pa.array(texts), 5)
    own = [set(sets.hashes[sets.text == i].tolist()) for i in range(len(texts))]
    sketches = of_equal_length(sets.sketches())
    apart = np.bitwise_count(sketches[:, None] ^ sketches).sum(axis=2)
    assert all(apart[i, j] <= len(own[i] ^ own[j]) for i in range(4) for j in range(4))
    assert apart[0, 2] * 180 > 20 * (len(own[0]) + len(own[2]))


def test_repeated_passages(spark, docs, no_docs, rows):
    passages = [f"passage {i} " + "".join(random.Random(i).choices("klmnop", k=60)) for i in range(3)]
    # Passages that only rows without an id share, or one such row and a document.
    unnamed = [(None, f"u {passages[0]} v"), (None, f"w {passages[0]} x"), (None, f"y {passages[1]}"), (9000, f"{passages[1]} z")]
    unnamed += [(None, passages[2])] * 2 + [(9001, f"{passages[2]} end"), (None, None)]
    rows = [*rows, *((i, text, None, None, None, None, None) for i, text in unnamed)]
    docs = docs.union(spark.createDataFrame(rows[-len(unnamed):], SCHEMA))
    length, texts = 40, [(i, (text or "").encode()) for i, text, *_ in rows]
    held = Counter(x[k:k + length] for _, x in texts for k in range(len(x) - length + 1))
    want = Counter()
    for i, x in texts:
        gone = np.zeros(len(x) + 1, bool)
        for k in range(len(x) - length + 1):
            if held[x[k:k + length]] > 1:
                gone[k:k + length] = True
        spans = int(np.count_nonzero(np.diff(np.append(False, gone).astype("i1")) == 1))
        want[i, np.frombuffer(x, "u1")[~gone[:-1]].tobytes(), len(x), int(gone.sum()), spans] += 1
    found = drop_repeated_passages(docs, length).collect()
    assert Counter((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found) == want
    assert drop_repeated_passages(no_docs).count() == 0


def test_equal_surroundings_are_sorted_once(spark, monkeypatch):
    # Made-up texts that repeat one sentence, each after a beginning of its own.
    texts = ["".join(random.Random(i).choices("abcdefgh", k=50)) + "Is it so. " * 60 for i in range(20)]
    sorted_rows = []

    def counted(rows, work, names):
        sorted_rows.append(rows.count())
        return by_piece(rows, work, names)

    monkeypatch.setattr("snapdiff.llm.passages.by_piece", counted)
    found = drop_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 40).collect()
    assert {(r.n_bytes, r.n_spans) for r in found} == {(650, 1)} and all(600 <= r.n_removed < 610 for r in found)
    assert 0 < sorted_rows[0] < 20 * 2 * 20


def test_farthest_shared_bytes():
    pick = random.Random(5)
    after, before = ([bytes(pick.choices(b"ab\0", k=pick.randint(0, 12))) for _ in range(150)] for _ in range(2))

    def shared(a, b):
        return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))

    both = [[(shared(after[i], after[j]), shared(before[i], before[j])) for j in range(150) if j != i] for i in range(150)]
    right, left = (Neighbours(pa.array(x, pa.binary())) for x in (after, before))
    assert right.farthest(left, 6).tolist() == [max((r for r, b in pairs if r + b >= 6), default=0) for pairs in both]


def test_multikey_quicksort():
    pick = random.Random(3)
    strings = [bytes(pick.choices(b"ab\0", k=pick.randint(0, 30))) for _ in range(500)]
    assert [strings[i] for i in multikey_quicksort(strings)] == sorted(strings)


def test_packing(docs, no_docs, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = Counter()
    for i, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for k in range(0, len(ids), 512):
            want[i, k // 512, k, len(ids[k:k + 512]), zlib.crc32(ids[k:k + 512].tobytes())] += 1
    found = pack_documents(docs, capacity=512).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == want
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        assert [o for o, _ in sorted(parts)] == np.cumsum([0, *(n for _, n in sorted(parts))])[:-1].tolist()
        assert sum(n for _, n in parts) <= 512
    assert len(sequences) <= -(-sum(r.length for r in found) // 512) + 1
    assert pack_documents(no_docs).count() == 0


def test_local_search_empties_bins():
    lengths = np.array([6, 6, 4, 4, 5, 5, 3, 7])
    bins = improve(lengths, np.arange(8), 10)
    assert np.bincount(bins, lengths).max() <= 10 and bins.max() + 1 == 4
    many = np.random.default_rng(0).integers(1, 100, 800)
    packed = improve(many, best_fit(many, 100), 100)
    assert np.bincount(packed, many).max() <= 100 and packed.max() < best_fit(many, 100).max() + 1


def test_local_search_tries_all_pairs_and_ends_without_a_step_left():
    lengths = np.array([10] * 64 + [3, 3, 5, 700])
    bins = np.array([0] * 66 + [1, 1])
    fill = np.bincount(bins, lengths).astype("i8")
    assert _step(lengths, bins, fill, 0, 706) and fill.tolist() == [645, 706]
    assert np.bincount(bins, lengths).tolist() == [645, 706]
    for seed in range(60):
        lengths = np.random.default_rng(seed).integers(15, 70, 60)
        bins = improve(lengths, best_fit(lengths, 100), 100)
        fill = np.bincount(bins, lengths).astype("i8")
        assert fill.max() <= 100
        if len(fill) > -(-lengths.sum() // 100):
            assert not any(_step(lengths, bins.copy(), fill.copy(), source, 100) for source in range(len(fill)))


def test_shards(docs, no_docs, rows):
    found = shard_documents(docs, 4).collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == Counter(
        (i, len((text or "").encode()) + 1, zlib.crc32((text or "").encode())) for i, text, *_ in rows
    )
    slots, shards, texts = defaultdict(list), defaultdict(set), {i: text or "" for i, text, *_ in rows}
    for r in found:
        slots[r.shard].append(r.slot)
        shards[texts[r.doc_id]].add(r.shard)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert all(len(x) == 1 for x in shards.values())
    assert shard_documents(no_docs).count() == 0


def test_rows_of_a_cut_group_meet_only_their_own_part(spark):
    rows = spark.createDataFrame([(i, 5, 1, 1) for i in range(300)] + [(300, 7, 2, 2)], "doc_id long, size long, text_crc32 long, text_key long")
    where = spark.createDataFrame(
        [(5, 1, 1, 50, part, part % 4) for part in range(50)] + [(7, 2, 2, 1, 0, 3)],
        "size long, text_crc32 long, text_key long, parts long, part long, shard int",
    )
    found = with_shards(rows, where)
    assert Counter(r.doc_id for r in found.collect()) == Counter(range(301))
    assert len({r.part for r in found.collect()}) > 40
    joins = re.findall(r"Join (?:Inner|LeftOuter), .*", found._jdf.queryExecution().optimizedPlan().toString())
    assert len(joins) == 2 and "part#" in joins[0]


def test_copies_beyond_a_shard_are_cut_evenly(spark):
    table = spark.createDataFrame([(i, "same text" if i % 3 else f"text {i:04d}") for i in range(3000)], "doc_id long, text string")
    found = shard_documents(table, 4).toPandas()
    assert sorted(found.doc_id) == list(range(3000))
    assert found.groupby("shard")["size"].sum().max() < 1.1 * found["size"].sum() / 4
    whole = shard_documents(table, 4, cut_groups=False).toPandas()
    assert whole[whole.doc_id % 3 > 0].shard.nunique() == 1 and len(whole) == 3000


def test_bins_of_many_cells_are_put_together_level_by_level(spark):
    sizes = np.random.default_rng(3).integers(1, 100, 60).tolist()
    bins = spark.createDataFrame([(i // 3, i % 3, size) for i, size in enumerate(sizes)], "cell long, bin long, bytes long")
    found = bins.join(placed_bins(bins, 20, 100, 4, per_cell=3), ["cell", "bin"]).toPandas()
    assert len(found) == 60 and set(found.shard) == {0, 1, 2, 3}
    assert found.groupby("shard")["bytes"].sum().max() <= sum(sizes) / 4 + 100


def test_best_fit_decreasing_takes_the_tightest_bin():
    assert best_fit_decreasing([3, 7, 5, 5, 12], 10) == [1, 1, 2, 2, 0]
    sizes = np.random.default_rng(1).integers(1, 60, 3000)
    bins = best_fit_decreasing(sizes.tolist(), 100)
    assert np.bincount(bins, sizes).max() <= 100 and max(bins) + 1 <= 1.02 * sizes.sum() / 100 + 1


def test_mixture_meets_its_shares(spark, docs, no_docs):
    texts = invented(3000, 5)
    many = spark.createDataFrame([(i, x, "en" if i % 5 else "de", "s") for i, x in enumerate(texts)], "doc_id long, text string, lang string, source string")
    shares = {"lang": {"en": 0.6, "de": 0.4}}
    found = mix_documents(many, keep=0.4, shares=shares, topics=2).toPandas()
    kept = found[found.kept]
    assert abs(kept.n_tokens.sum() / found.n_tokens.sum() - 0.4) < 0.04
    assert abs(kept[kept.lang == "de"].n_tokens.sum() / kept.n_tokens.sum() - 0.4) < 0.05
    assert draw_mixture(docs, keep=1.0).columns == docs.columns
    assert draw_mixture(docs, keep=1.0).count() == docs.count()
    assert mix_documents(no_docs).count() == 0


def test_pseudonyms_keep_format_and_links(spark, docs, no_docs):
    # All values are made up for this test.
    card = "411111111111111"
    card += check_digit(card)
    text = f"a {card} b 2024-03-05 c 05.03.2024 d 13/12/2001 e 10.1.2.3 f x.Yz9@mail.example g GB82 WEST 1234 5698 7654 32 h 123-45-6789"
    wrong = f"{card[:-1]}{(int(card[-1]) + 1) % 10} 2024-13-05 300.1.2.3"
    rows = [(1, text), (2, " ".join(re.findall("....", card))), (3, wrong), (4, None), (5, "")]
    found = {r.doc_id: r for r in pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "secret").collect()}
    new = found[1].text
    assert found[1].n_replaced == 8 and re.sub(r"\d", "0", new.split(" f ")[0]) == re.sub(r"\d", "0", text.split(" f ")[0]).replace("00.0.0.0", re.sub(r"\d", "0", new.split(" e ")[1].split()[0]))
    own = new.split()[1]
    assert own != card and check_digit(own[:-1]) == own[-1] and found[2].text.replace(" ", "") == own
    iso, day = re.search(r"\d{4}-\d\d-\d\d", new)[0], re.search(r"\d\d\.\d\d\.\d{4}", new)[0]
    assert iso.split("-") == day.split(".")[::-1]
    assert (found[3].text, found[3].n_replaced, found[4].text, found[5].text) == (wrong, 0, None, "")
    assert pseudonymise(docs, "s").count() == docs.count() and pseudonymise(no_docs, "s").count() == 0


@pytest.mark.parametrize("text, value", [
    # All values are made up for this test.
    ("4111 1111 1111 1111 12/27", "4111 1111 1111 1111"),
    ("order 12 4111111111111111", "4111111111111111"),
    ("4111111111111111 123 7", "4111111111111111"),
    ("no. 77 3782 822463 10005 12/27", "3782 822463 10005"),
    ("BE68 5390 0754 7034 BIC", "BE68 5390 0754 7034"),
    ("AB12 BE68 5390 0754 7034 KREDBEBB", "BE68 5390 0754 7034"),
    ("12 555-123-4567 89", "555-123-4567"),
    ("1234 5678 9012 3 10.1.2.3 5", "10.1.2.3"),
])
def test_pseudonyms_beside_other_numbers(text, value):
    own = Pseudonyms(b"k")
    alone, count = own.text(value)
    assert count == 1 and alone != value
    assert own.text(text) == (text.replace(value, alone), 1)


@pytest.mark.parametrize("text, value", [
    # All values are made up for this test.
    ("-bob@example.org", "bob@example.org"),
    ("..bob@example.org-", "bob@example.org"),
    ("_bob@example.org_", "bob@example.org"),
    ("-4111 1111 1111 1111-", "4111 1111 1111 1111"),
    ("card_4111111111111111_", "4111111111111111"),
    ("-555-123-4567", "555-123-4567"),
    ("Call555-123-4567Fax", "555-123-4567"),
    ("(555)1234567", "(555)1234567"),
    ("+15551234567", "+15551234567"),
    ("tel:+1 (555) 123-4567 2024", "+1 (555) 123-4567"),
    ("+44 20 7946 0958", "+44 20 7946 0958"),
    ("-+44 (0)20 7946 0958.", "+44 (0)20 7946 0958"),
    ("+33 1 23 45 67 89", "+33 1 23 45 67 89"),
    ("2024-03-05T12:00:00Z", "2024-03-05"),
    ("log-2024-03-05_12.txt", "2024-03-05"),
    ("/05/13/2024/", "05/13/2024"),
    ("1.05.03.2024", "05.03.2024"),
    ("ip_10.1.2.3:80", "10.1.2.3"),
    ("-123-45-6789-", "123-45-6789"),
])
def test_pseudonyms_of_every_common_form(text, value):
    own = Pseudonyms(b"k")
    alone, count = own.text(value)
    assert count == 1 and alone != value and re.sub(r"\w", "0", alone) == re.sub(r"\w", "0", value).replace("00.0.0.0", re.sub(r"\d", "0", alone))
    assert own.text(text) == (text.replace(value, alone), 1)


def test_pseudonyms_link_phone_numbers_and_leave_other_numbers():
    own = Pseudonyms(b"k")
    digits = {re.sub(r"\D", "", own.text(x)[0])[-10:] for x in ("+15551234567", "+1 (555) 123-4567", "555.123.4567")}
    assert len(digits) == 1
    assert own.text("+49 30 123456 05.03.2024")[1] == 2
    for other in ("1700000000", "v1.2.3.4", "1.2.3.4.5", "550e8400-e29b-41d4-a716-446655440000", "lodash@4.17.21", "12024-03-05"):
        assert own.text(other) == (other, 0)


def test_pseudonyms_link_names_however_they_are_written():
    # All addresses are made up for this test.
    own = Pseudonyms(b"k")
    for forms in (
        ("bob.mc-coy7@example.org", "Bob.Mc-Coy7@example.org", "BOB.MC-COY7@example.org"),
        ("m\u00fcller@example.org", "M\u00dcLLER@example.org", "Mu\u0308ller@example.org"),
        ("\u0438\u0432\u0430\u043d@example.org", "\u0418\u0432\u0430\u043d@example.org"),
        ("stra\u00dfe@example.org", "Stra\u00dfe@example.org"),
    ):
        new = [own.text(form) for form in forms]
        assert {count for _, count in new} == {1} and len({text.lower() for text, _ in new}) == 1
        name, first = new[0][0].split("@")[0], forms[0].split("@")[0]
        assert len(name) == len(first) and name != first
        assert new[1][0][0].isupper() or new[1][0][0] == new[0][0][0]
    assert own.text("\u8bf7\u8054\u7cfbbob@example.org")[0] == "\u8bf7\u8054\u7cfb" + own.text("bob@example.org")[0]
    names = [a + b for a in "ab\u00e4\u00fc" for b in "xy\u00f6\u00df"]
    assert len({own.text(f"{name}@example.org")[0] for name in names}) == len(names)


def test_pseudonyms_are_a_permutation():
    permute = Pseudonyms(b"k").permute
    assert sorted(permute("x", i, 1000, lambda x: x % 7 > 0) for i in range(1000) if i % 7) == [i for i in range(1000) if i % 7]


def test_neighbours_recall(spark):
    vectors = np.random.default_rng(0).normal(size=(1500, 32))
    vectors[7] = vectors[8]
    rows = [(i, x.tolist()) for i, x in enumerate(vectors)]
    rows += [(2000, None), (2001, [0.0] * 32), (2002, [float("nan")] * 32), (2003, [None] * 32), rows[5]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.filter("vec_id < 40 or vec_id >= 2000"), k=5, block=400, chunk=15).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosine = unit[:40] @ unit.T
    cosine[np.arange(40), np.arange(40)] = -2
    best = np.argsort(-cosine, axis=1)[:, :5]
    assert found.groupby("query_id")["rank"].apply(list).tolist() == [[1, 2, 3, 4, 5]] * 40
    hits = sum(r.vec_id in best[r.query_id] for r in found.itertuples())
    assert hits >= 0.9 * 200
    assert np.allclose(found.score, cosine[found.query_id, found.vec_id])
    few = nearest_neighbours(table.filter("vec_id in (1, 2)"), table.filter("vec_id = 1"))
    assert [(r.rank, r.vec_id) for r in few.collect()] == [(1, 2)]
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_toxicity_on_held_out_documents(spark, docs, no_docs):
    texts = invented(1500, 9)
    # Every fifth text gets made-up rude words.
    rude = [x + " " + " ".join(["blorgh", "snarfle"] * (1 + len(x.split()) // 20)) if i % 5 == 0 else x for i, x in enumerate(texts)]
    many = spark.createDataFrame(list(enumerate(rude)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1500)], "doc_id long, toxic int")
    found = score_toxicity(many, labels).toPandas()
    assert (found.held_out == [zlib.crc32(str(i).encode()) % 3 == 1 for i in found.doc_id]).all()
    unseen = found[found.held_out]
    assert (unseen.predicted == (unseen.doc_id % 5 == 0)).mean() > 0.97
    assert {r.score for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.0}
    assert drop_toxic(docs, labels.limit(0)).count() == docs.count()
    assert score_toxicity(no_docs, labels).count() == 0


def test_toxicity_learns_from_all_labelled_documents(spark):
    # Every fourth text gets one of 20 made-up rude words, so few texts hold the same one.
    texts = [x + f" blorgh{i // 4 % 20}" * (3 + len(x.split()) // 10) if i % 4 == 0 else x for i, x in enumerate(invented(3000, 11))]
    many = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(3000)], "doc_id long, toxic int")
    found = score_toxicity(many, labels, threshold=0.5, max_documents=40).toPandas()
    unseen = found[found.held_out]
    assert (unseen.predicted == (unseen.doc_id % 4 == 0)).mean() > 0.95


def test_columns_named_like_helpers_keep_their_values(spark):
    names = ["digest", "digest_", "copy", "copy_", "kept_id", "kept_id_", "keep_id", "row", "text_sha256", "root", "topic"]
    rows = [(i, text, "en", "a", *[f"{name}{i}" for name in names]) for i, text in enumerate(["one two three"] * 3 + ["four five six"])]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long, text string, lang string, source string", *[f"{n} string" for n in names]]))
    given = {tuple(r) for r in rows}
    for kept in (drop_exact_duplicates(docs), drop_near_duplicates(docs, width=2)):
        assert kept.columns == docs.columns and {tuple(r) for r in kept.collect()} == {rows[0], rows[3]}
    drawn = draw_mixture(docs, keep=1.0)
    assert drawn.columns == docs.columns and {tuple(r) for r in drawn.collect()} <= given
    labels = spark.createDataFrame([(0, 1), (3, 0)], "doc_id long, toxic int")
    assert {tuple(r) for r in drop_toxic(docs, labels).collect()} <= given
