"""Exact copies, near copies and repeated lines against brute force."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plantline.llm import dense_groups, near_dedup, shingles
from plantline.llm.components import components
from plantline.llm.exact_dedup import exact_duplicates
from plantline.llm.line_dedup import remove_repeated_lines
from tests.llm.rows import documents, odd_texts


def test_exact_duplicates_with_colliding_digests(spark):
    texts = odd_texts() + ["other", "word"]
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    # The second digest makes many different texts collide.
    for options in ({}, {"digest": lambda text: F.length(text) % 3}):
        rows = exact_duplicates(documents(spark, texts), **options).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == want
    smallest = exact_duplicates(documents(spark, texts), keep="smallest").where("kept").count()
    assert smallest == len(groups)
    assert exact_duplicates(documents(spark, [])).count() == 0


def roots(edges, ids):
    parent = {i: i for i in ids}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_components_of_paths_stars_and_loops(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 230)] + [(5, 5)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    want = {i: c for i, c in roots(edges, {i for e in edges for i in e}).items() if i != c}
    assert {r.id: r.component for r in components(spark.createDataFrame(edges, "u long, v long")).collect()} == want
    assert components(spark.createDataFrame([], "u long, v long")).count() == 0


def word_sets(texts, width):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    out = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower))
        out.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    return out


def near_copy_texts():
    """A large group of near copies, small groups around the threshold and unrelated texts."""
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)]
    base = rng.choices(vocabulary, k=120)
    texts = []
    for _ in range(80):
        copy = list(base)
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        texts.append(" ".join(copy))
    for size in (3, 5, 8, 20, 60):
        first = rng.choices(vocabulary, k=size)
        texts += [" ".join(first), " ".join(first).upper(), " ".join([*first, "end"]), " ".join([*first, *rng.choices(vocabulary, k=size // 4)])]
    return texts + [" ".join(rng.choices(vocabulary, k=50)) for _ in range(20)] + odd_texts()


@pytest.mark.parametrize("paired", [32, 3])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, paired):
    monkeypatch.setattr(near_dedup, "PAIRED", paired)  # larger buckets are compared in blocks
    monkeypatch.setattr(dense_groups, "BLOCK", 20)
    texts = near_copy_texts()
    sets = word_sets(texts, 4)
    ids = range(len(texts))
    links = [(a, b) for a in ids for b in range(a) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = {i: (len(sets[i]), c, c == i) for i, c in roots(links, ids).items()}
    rows = near_dedup.near_duplicates(documents(spark, texts), width=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == want
    assert near_dedup.near_duplicates(documents(spark, [])).count() == 0


def test_estimate_rarely_drops_a_pair_at_the_threshold():
    n, t, c = near_dedup.REGISTERS, 0.8, near_dedup.COLLISION
    least = t - near_dedup.DEVIATIONS * math.sqrt(t * (1 - t) / n)  # for large sets
    equal = t + (1 - t) * c
    dropped = [k for k in range(n + 1) if (k / n - c) / (1 - c) < least]
    assert sum(math.comb(n, k) * equal**k * (1 - equal) ** (n - k) for k in dropped) < 1e-6


def test_common_elements_in_column_slices(monkeypatch):
    monkeypatch.setattr(dense_groups, "COLUMNS", 3)
    rng = random.Random(15)
    left, right = ([sorted(rng.sample(range(40), rng.randrange(30))) for _ in range(n)] for n in (7, 5))
    counts = dense_groups.common_elements(pa.array(left, pa.list_(pa.int64())), pa.array(right, pa.list_(pa.int64())))
    assert counts.tolist() == [[len(set(a) & set(b)) for b in right] for a in left]


def test_word_hashes_do_not_depend_on_segments(monkeypatch):
    text = b"Some words here " * 40 + b"y" * 300 + b" end"
    whole = shingles.words([b"", text, b"Words"])
    monkeypatch.setattr(shingles, "SEGMENT", 64)
    parts = shingles.words([b"", text, b"Words"])
    long_word = [len(w) for w in text.split()].index(300)
    keep = np.arange(len(whole[1])) != long_word
    assert len(parts[0]) == 0 and (parts[1][keep] == whole[1][keep]).all()
    assert parts[2][0] == whole[2][0] == whole[1][1]


def removed_lines(texts, min_words):
    """All runs of whole lines with enough words that an earlier place has, by trying every run."""
    runs, removed = {}, {i: set() for i in range(len(texts))}
    rows = [[(n, " ".join(line.split(" ")).strip()) for n, line in enumerate((t or "").split("\n")) if line.strip()] for t in texts]
    for doc, lines in enumerate(rows):
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                if sum(len(line.split()) for _, line in lines[a : b + 1]) >= min_words:
                    runs.setdefault(tuple(line for _, line in lines[a : b + 1]), []).append((doc, lines[a][0], lines[b][0]))
    for places in runs.values():
        first = min(places)
        for doc, a, b in places:
            if doc != first[0] or a > first[2]:
                removed[doc] |= {n for n, _ in rows[doc] if a <= n <= b}
    return removed


def removed_words(texts, min_words):
    """Words in a run of ``min_words`` that an earlier place has, by trying every run."""
    origin, removed = {}, {i: set() for i in range(len(texts))}
    for doc, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        for a in range(len(words) - min_words + 1):
            first = origin.setdefault(tuple(words[a : a + min_words]), (doc, a))
            if doc != first[0] or a >= first[1] + min_words:
                removed[doc] |= set(range(a, a + min_words))
    return removed


def check_removed(texts, rows, min_words):
    by_line = removed_lines(texts, min_words)
    for doc, want in removed_words(texts, min_words).items():
        source, removed = texts[doc] or "", rows[doc].removed
        places = [m.start() for m in re.finditer(r"[^\x20\x09-\x0D]+", source)]
        got = {n for n, at in enumerate(places) if any(r["start"] <= at < r["end"] for r in removed)}
        assert got == want, (doc, source)
        left = "".join(c for n, c in enumerate(source) if not any(r["start"] <= n < r["end"] for r in removed))
        assert rows[doc].text == (None if texts[doc] is None else left)
        assert left.split() == [w for n, w in enumerate(source.split()) if n not in want]
        # Every repeated run of whole lines is among them.
        assert by_line[doc] <= {n for r in removed for n in range(r["first"], r["last"] + 1)}


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(6)
    lines = ["one", "two words", "three short words", "a line of five words", "", "  ", "six words are in this line"]
    lines += [f"only here {i} {i}" for i in range(6)]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(60)] + [None, "", "one\n" * 30]
    rows = {r.doc_id: r for r in remove_repeated_lines(documents(spark, texts), min_words=7).collect()}
    check_removed(texts, rows, 7)
    assert remove_repeated_lines(documents(spark, [])).count() == 0


def test_repeated_passages_within_lines(spark):
    rng = random.Random(16)

    def some(n):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))

    # Made-up words.
    passage, short = some(50), some(49)
    texts = [f"{some(9)} {passage} {some(30)}", f"{some(20)} {passage} end", f"start {short} end", f"{some(3)} {short} {some(4)}"]
    texts += [f"Top\n  {passage}\nnext", f"Top\nhere {passage}\nafter", f"Also\n{passage}", passage.replace(" ", "\n", 9) + " other"]
    # Few different words: long stretches without a picked word, and many with nothing else.
    texts += [" ".join(rng.choices(["a", "b"], k=150)) for _ in range(4)] + [f"{w} " * 120 for w in "abcdefgh"]
    texts += [" ".join(t.split()[k : k + 70]) for t in texts[8:12] for k in (3, 40)] + odd_texts()
    rows = {r.doc_id: r for r in remove_repeated_lines(documents(spark, texts)).collect()}
    check_removed(texts, rows, 50)
    assert rows[1].text == texts[1].replace(passage + " ", "") and rows[3].text == texts[3]
    assert [rows[i].text for i in range(4, 8)] == ["Top\nnext", "Top\nhere\nafter", "Also", "other"]
