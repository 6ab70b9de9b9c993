"""The Merkle manifest against a tree built by recursion."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from plantline.llm.manifest import build_manifest, folded, path_hash
from tests.llm.rows import odd_texts


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(hashes: list[str]) -> tuple[str, list[str]]:
    """The root, and the joined siblings of each hash from the bottom up."""
    siblings, at = [""] * len(hashes), list(range(len(hashes)))
    while len(hashes) > 1:
        for i, place in enumerate(at):
            first = place // 8 * 8
            siblings[i] += "".join(h for j, h in enumerate(hashes[first : first + 8], first) if j != place)
            at[i] = place // 8
        hashes = [sha("".join(hashes[i : i + 8])) for i in range(0, len(hashes), 8)]
    return hashes[0], siblings


def test_manifest_equals_recursion_and_finds_changes(spark):
    texts = odd_texts() + [f"Text {i}" for i in range(150)]
    langs = ["en"] * 90 + ["de"] * 9 + [None] * 8 + ["é", "z"] + ["fr"] * 200
    docs = [(i * 3, "s" if i % 4 else None, langs[i], len(t or ""), t) for i, t in enumerate(texts)]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, source string, lang string, n_chars int, text string, tree string, nth int")
    received = F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))
    found = build_manifest(table, received={"text": received}).withColumn("folded", folded(F.col("received_leaf"), F.col("path")))
    found = {r.doc_id: r for r in found.withColumn("proof", path_hash(F.col("path"))).collect()}

    groups = {}
    for d in docs:
        groups.setdefault(d[2], []).append(d)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf(*d) for d in groups[g]]) for g in order}
    root, above = tree([trees[g][0] for g in order])
    assert len(found) == len(docs)
    for g, upper in zip(order, above):
        for d, lower in zip(groups[g], trees[g][1]):
            r = found[d[0]]
            assert (r.leaf, r.subroot, r.root, r.proof) == (leaf(*d), trees[g][0], root, sha(lower + upper))
            intact = d[0] % 2 or (d[4] or "").lower() == (d[4] or "")
            assert (r.folded == root) == bool(intact)


def test_small_tables(spark):
    schema = "doc_id long, source string, lang string, n_chars int, text string"
    assert build_manifest(spark.createDataFrame([], schema)).count() == 0
    lone = build_manifest(spark.createDataFrame([(1, None, None, None, None)], schema)).first()
    assert lone.leaf == lone.subroot == lone.root == leaf(1, None, None, None, None) and lone.path == []
    repeated = build_manifest(spark.createDataFrame([(1, "a", "en", 1, "b")] * 3, schema)).collect()
    assert len(repeated) == 3 and {r.root for r in repeated} == {sha(leaf(1, "a", "en", 1, "b") * 3)}
