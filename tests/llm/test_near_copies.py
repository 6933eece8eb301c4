from __future__ import annotations

import random
import re

import numpy as np
import pytest

from recordflow.llm import line_dedup, linking, near_duplicates
from recordflow.llm.common import scratch
from recordflow.llm.components import components
from recordflow.llm.signatures import Signer, most_differing_bits


def groups_by_hand(sets, percent=80):
    """Smallest index of each set's group, comparing every pair."""
    label = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((label[i], label[j]))
                label = [a if x == b else x for x in label]
    return label


def made_up_documents():
    rng = random.Random(4)
    texts = [None, "", " \n", "word", "WORD", "a b", "Ä b", "ä b"]
    for size in (12, 60, 300):
        for _ in range(4):
            base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
            for copy in range(9):
                edited = list(base)
                for _ in range(size * copy // 60):
                    edited[rng.randrange(size)] = f"e{rng.randrange(10**6)}"
                texts.append(" ".join(edited))
    return texts


@pytest.mark.parametrize("length", [2, 5])
def test_groups_equal_comparing_all_pairs(spark, length):
    texts = made_up_documents()
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append(set(zip(*(w[i:] for i in range(length)))) or set(filter(None, [tuple(w)])))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, length).collect()}
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [rows[i].component_id for i in range(len(texts))] == groups_by_hand(sets)


def test_texts_that_only_share_word_pairs_both_stay(spark):
    words = [f"w{i}" for i in range(100)]  # made-up text; in the second one four words differ
    other = [f"e{i}" if i % 25 == 12 else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(other)), (3, " ".join(words[:95]))], "doc_id long, text string")
    assert sorted(r.doc_id for r in near_duplicates.keep_one_per_group(spark, docs, "").collect()) == [1, 2]


def test_no_documents_and_repeated_rows(spark):
    docs = spark.createDataFrame([(3, "a b c", "x"), (3, "a b c", "x"), (None, "q r s", None)], "doc_id long, text string, key string")
    assert near_duplicates.near_duplicates(docs.limit(0), 2).count() == 0
    assert near_duplicates.keep_one_per_group(spark, docs, "").count() == 2
    assert line_dedup.drop_repeated_lines(spark, docs.limit(0), "").count() == 0
    assert line_dedup.drop_repeated_lines(spark, docs, "").columns == ["doc_id", "text", "key"]


def test_another_text_under_the_same_id_stays(spark):
    copy, own = " ".join(f"w{i}" for i in range(60)), " ".join(f"v{i}" for i in range(60))
    docs = spark.createDataFrame([(1, copy), (2, copy), (2, own), (2, own), (None, copy)], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates.keep_one_per_group(spark, docs, "").collect())) == [(1, copy), (2, own)]


def test_first_of_similar_lines_stays(spark):
    long = "This made-up line is long enough to be compared with the other lines of the corpus, and it says little."
    near = long.replace("says", "said")
    rows = [(1, f"short\n{long}\nown line of the first document"), (2, f"{near}\n\nshort\n{long.upper()}"), (3, None), (4, long), (5, "")]
    cut = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.text, r.removed) for r in cut.collect()} == {1: (rows[0][1], 0), 2: ("", 3), 3: (None, 0), 4: ("", 1), 5: ("", 0)}


def test_hardly_a_pair_of_similar_lines_shares_no_bucket():
    rng = np.random.default_rng(5)
    shared, own = (rng.integers(0, 1 << 63, (20_000, n), np.uint64) * np.uint64(2) for n in (8, 2))  # 8 of 10 are shared
    signer, begins = Signer(line_dedup.BANDS, line_dedup.ROWS), np.arange(20_000) * 9
    a, b = (signer.fold(signer.samples(np.hstack([shared, own[:, i : i + 1]]).ravel(), begins))[0] for i in (0, 1))
    assert (a != b).all(axis=1).sum() < 10


def made_up_candidates(spark, lines):
    """These lines as sets that are to be compared."""
    docs = spark.createDataFrame([("\n".join(lines), list(range(len(lines))))], "text string, wanted array<int>")
    return line_dedup._line_texts(docs).dropDuplicates(["key"])


@pytest.mark.parametrize("block", [linking.BLOCK, 40])
def test_near_copies_yield_few_links_and_miss_no_group(spark, monkeypatch, block):
    monkeypatch.setattr(linking, "BLOCK", block)
    rng, lines = random.Random(6), []
    for _ in range(2):  # made-up lines: two families, each with many variants of one line
        base = rng.choices("abcdefghijklmnopqrstuvwxyz ", k=300)
        for _ in range(150):
            varied = list(base)
            for _ in range(rng.randrange(5)):
                varied[rng.randrange(1, 300)] = rng.choice("0123456789")
            lines.append("".join(varied))
    lines = sorted(set(lines))
    sets = [set(x.tolist()) for x in line_dedup.line_sets(lines)]
    similar = sum(100 * len(x & y) >= 80 * len(x | y) for i, x in enumerate(sets) for y in sets[:i])
    most_bits = most_differing_bits(line_dedup.BANDS * line_dedup.ROWS, 0.8, 3.5)
    with scratch(spark) as hold:
        texts = hold(made_up_candidates(spark, lines), "texts")
        close = linking.close_members(linking.in_rooms(texts.drop("text"), hold), 80, most_bits)
        links = hold(linking.confirmed_links(close.join(texts, "key"), line_dedup.line_sets, 80, most_bits), "links")
        text_of = {bytes(r.key): r.text for r in texts.collect()}
        label = dict(components(links).collect())
        if block > len(lines):
            assert links.count() < similar / 4
    groups = groups_by_hand(sets)
    found = {text_of[bytes(k)]: bytes(v) for k, v in label.items()}
    by_group = {}
    for line, group in zip(lines, groups):
        by_group.setdefault(group, set()).add(found.get(line, line))
    assert all(len(labels) == 1 for labels in by_group.values())
    assert len(set.union(*by_group.values())) == len(by_group)


def test_marks_rule_out_unlike_sets_and_no_similar_ones():
    rng = np.random.default_rng(3)
    for size in (1, 5, 40, 200, 3000):
        pool = rng.integers(0, 1 << 63, (300, 2 * size), np.uint64)
        shift = rng.integers(0, size // 2 + 1, 300)
        x, y = [np.sort(p[:size]) for p in pool], [np.sort(p[s : s + size]) for p, s in zip(pool, shift)]
        near = linking._may_be_similar(linking._marks(x), linking._marks(y), np.full(300, 2 * size), 80)
        similar = np.array([linking._similar(a, b, 80) for a, b in zip(x, y)])
        assert near[similar].all()
        if size <= 200:  # unlike items rarely share a bit
            assert near[(size - shift) / (size + shift) < 0.7].sum() < 5


def test_lines_are_told_apart_by_every_byte():
    base = "abcdefghijklmnopqrstuvwx"
    lines = [base[:n] for n in range(1, 25)] + [base[:i] + "#" + base[i + 1 :] for i in range(24)] + [base[8:16] + base[:8], " " + base]
    _, begins, hashes = line_dedup.line_shingles("\n \n\n".join(lines + [base.upper()]))
    keys = [tuple(k) for k in line_dedup.line_keys(begins, hashes).tolist()]
    assert len(set(keys)) == len(lines) and keys[-1] == keys[23]


def test_line_sets_equal_shingles_taken_one_by_one():
    lines = ["ab", "aaaaaaaaaaaaaaaaaaaa", "The end, the END, the end.", "é" * 9]
    number, begins, hashes = line_dedup.line_shingles("\n".join(["", *lines, " \t"]))
    sets = line_dedup.line_sets(lines)
    assert number.tolist() == [1, 2, 3, 4] and np.diff([*begins, len(hashes)]).tolist() == [len(x.encode()) for x in lines]
    for line, found in zip(lines, sets):
        data = line.lower().encode()
        padded = data + b"\n" * 8
        assert len(found) == len({padded[i : i + 8] for i in range(len(data))}) and (found[1:] > found[:-1]).all()


def test_pairs_take_twelve_bytes():
    pairs = np.random.default_rng(8).integers(0, 1 << 48, (2, 1000), np.uint64)
    sent = linking._pack(pairs[:, 100:])
    assert len(sent) == 12 * 900 and (linking._unpack(sent) == pairs[:, 100:]).all()


def test_sets_go_only_to_buckets_they_share(spark):
    rng = random.Random(9)
    lines = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=200)) for _ in range(100)]  # made-up lines, unlike each other
    near = [lines[0] + "!", lines[0] + "?"]
    with scratch(spark) as hold:
        dealt = linking.in_rooms(hold(made_up_candidates(spark, lines + near), "texts").drop("text"), hold)
        met = dealt.groupBy("band", "half").count().filter("count > 1").count()
        assert met >= line_dedup.BANDS / 2 and dealt.count() < 600  # of 2040


def test_short_lines_count_as_copies(spark):
    rows = [(1, "Read more\n}\nab\n \n"), (2, "}\nREAD MORE\n\n \nabc\nx"), (3, "x\nab\né")]
    cut = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.text, r.removed) for r in cut.collect()} == {1: (rows[0][1], 0), 2: ("\n \nabc\nx", 2), 3: ("é", 2)}


def test_components_of_random_links(spark):
    rng = random.Random(1)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(i, i + 1) for i in range(1000, 1080)]
    parent = {x: x for pair in links for x in pair}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {x: root(x) for a, b in links if a != b for x in (a, b)}
