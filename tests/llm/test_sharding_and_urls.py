"""The Hilbert curve, shard balance, and URL rules against brute force."""

from __future__ import annotations

import itertools
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from plantline.llm import numbering, sharding, url_rules
from tests.llm.rows import documents, odd_texts


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3)])
def test_neighbours_on_the_curve_touch(dimensions, bits):
    cells = sorted(itertools.product(range(1 << bits), repeat=dimensions), key=lambda p: sharding.hilbert_index(p, bits))
    assert sorted(sharding.hilbert_index(p, bits) for p in cells) == list(range(len(cells)))
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(cells, cells[1:]))


def test_shards_differ_by_one_row(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(numbering, "ROWS_PER_WINDOW", 20)
    texts = odd_texts() + ["same"] * 80
    docs = documents(spark, texts)
    dimensions = {"lang": F.col("lang"), "bytes": F.octet_length("text")}
    assigned = sharding.assign_shards(docs, 7, dimensions).cache()
    rows = assigned.collect()
    sizes = Counter(r.shard for r in rows)
    assert len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s, n in sizes.items() for i in range(n)}
    for r in rows:
        content = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(content) + 8, zlib.crc32(content))
    sharding.write_shards(docs, assigned, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert {(r.doc_id, r.shard) for r in written.collect()} == {(r.doc_id, r.shard) for r in rows}
    assert {r.shard for r in sharding.assign_shards(documents(spark, ["a", "b"]), 7, dimensions).collect()} <= set(range(7))
    assert sharding.assign_shards(documents(spark, []), 7, dimensions).count() == 0


def test_cuts_are_the_quantiles_of_all_values(spark):
    skewed = spark.range(40_000).select(F.when(F.col("id") % 4 > 0, F.col("id")).alias("v"))
    ordered = [i for i in range(40_000) if i % 4]
    assert sharding._cuts(skewed, 16) == [ordered[len(ordered) * i // 16] for i in range(1, 16)]
    assert sharding._cuts(spark.createDataFrame([("b",), ("a",), ("b",), (None,)], "v string"), 4) == ["a", "b"]


def judged(url, rules):
    """Host, path, winning rule and verdict, by trying every rule."""
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    fits = [
        (len(rule), rule, verdict)
        for rule, verdict in rules
        if host and f".{host}".endswith("." + rule.partition("/")[0]) and path.startswith(rule[rule.index("/") :])
    ]
    best = max(fits, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def test_url_rules_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "HOSTS_PER_PART", 5)  # rules reach over several parts
    rng = random.Random(13)
    labels, paths = ["net", "org", "a", "b", "ab", "www"], ["", "/", "/en/", "/en/x", "/de/1", "/en"]
    hosts = [".".join(rng.choices(labels, k=rng.randrange(1, 5))) for _ in range(60)]
    urls = [f"https://{h.upper() if rng.random() < 0.2 else h}{rng.choice(paths)}{rng.choice(['', '?q=/a/', '#x'])}" for h in hosts for _ in range(3)]
    urls += [None, "", "no scheme/net/", "http://", "x://net", "http://a.net?u=http://b.org/", "http://net/\n/en/", "http://a..net/"]
    rules = sorted({f"{'.'.join(rng.choices(labels, k=rng.randrange(1, 3)))}{rng.choice(['/', '/en/', '/de/'])}": rng.choice(["allow", "block"]) for _ in range(25)}.items())
    pages = spark.createDataFrame([(i, u, "h", 1) for i, u in enumerate(urls)], "page_id long, url string, host string, rule int")
    rows = url_rules.judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string")).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == {i: judged(u, rules) for i, u in enumerate(urls)}
    none = spark.createDataFrame([], "rule string, verdict string")
    assert {r.verdict for r in url_rules.judge_urls(pages, none, default="block").collect()} == {"block"}
    assert url_rules.judge_urls(pages.limit(0), spark.createDataFrame(rules, "rule string, verdict string")).count() == 0
