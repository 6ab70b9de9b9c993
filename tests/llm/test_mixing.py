"""The source mix against its laws and a plain resharing of the targets."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from plantline.llm import mixing
from tests.llm.rows import odd_texts


def plain_targets(sizes: dict, weights: list[float], budget: float) -> dict:
    """Deal the budget by weight; what is over twice a source's size goes round again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, full, left = dict.fromkeys(order, 0.0), set(), budget * sum(sizes.values())
    while left > 1e-9 and len(full) < len(order):
        total = sum(weight[s] for s in order if s not in full)
        for s in [s for s in order if s not in full]:
            target[s] += left * weight[s] / total
        left = 0.0
        for s in order:
            if target[s] >= 2 * sizes[s]:
                left += target[s] - 2 * sizes[s]
                target[s] = 2 * sizes[s]
                full.add(s)
    return target


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_RUN", 10)
    texts = odd_texts() + [" ".join(["w"] * (i % 37)) for i in range(400)]
    sources = [None, "Zeta", "alpha", "é", "beta", "hot", "hot", "hot", "hot"]
    rows = [(i, t, sources[i % 9] if i % 50 else "tiny", 5, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int, run string")
    mixed = mixing.mix_sources(docs, [(6, 4), (2, 2), (0, 2)]).cache()
    found = {r.doc_id: r for r in mixed.collect()}
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows}
    source = {i: s for i, _, s, *_ in rows}
    sizes = {s: sum(n for i, n in size.items() if source[i] == s) for s in set(source.values())}
    targets = plain_targets(sizes, [5, 2, 1], 1.5)
    taken = dict.fromkeys(sizes, 0)
    assert len(found) == len(rows)
    for i, r in found.items():
        assert (r["size"], r.source_size) == (size[i], sizes[source[i]]) and r.target == pytest.approx(targets[source[i]])
        assert 0 <= r.taken <= 2 * r["size"] and r.taken == sum(x.words for x in r.reads) and all(0 <= x.moment <= 1 for x in r.reads)
        taken[source[i]] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    again = mixing.mix_sources(docs.repartition(5), [(6, 4), (2, 2), (0, 2)]).collect()
    assert {r.doc_id: r for r in again} == found
    first = [r.reads[0].moment if r.reads else 2 for r in mixed.collect()]
    assert first == sorted(first)
    order = mixing.reading_order(mixed).collect()
    assert [r.moment for r in order] == sorted(r.moment for r in order) and sum(r.words for r in order) == sum(taken.values())


def test_weights_change_over_training(spark):
    docs = spark.createDataFrame([(i, "a b c d", "early" if i % 2 else "late") for i in range(4000)], "doc_id long, text string, source string")
    order = mixing.reading_order(mixing.mix_sources(docs, [(1, 0), (0, 1)], budget=1.0)).join(docs, "doc_id")
    # A weight that falls evenly from its peak to 0 has spent three quarters of its share by half time.
    half = order.where("moment < 0.5").groupBy("source").agg(F.sum("words").alias("words")).collect()
    assert {r.source: r.words / 8000 for r in half} == pytest.approx({"early": 0.75, "late": 0.25}, abs=0.01)


def test_tables_without_words(spark):
    schema = "doc_id long, text string, source string"
    assert mixing.mix_sources(spark.createDataFrame([], schema), [(1, 1)]).count() == 0
    silent = mixing.mix_sources(spark.createDataFrame([(1, None, None), (2, "", "a")], schema), [(1, 1)]).collect()
    assert [(r.taken, r.target, r.reads) for r in silent] == [(0, 0.0, [])] * 2
