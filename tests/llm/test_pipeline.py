"""The corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline
from plantline.llm.storage import stored
from tests.llm.test_language import sentence

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_clean_documents_and_drop_the_rest(spark):
    rng = random.Random(14)
    texts = ["\n".join(sentence(rng, lang, 12) for _ in range(8)) for lang in ["aa", "bb"] * 15]
    clean = len(texts)
    near = texts[2].split(" ")
    near[10] = "theing"
    passage = sentence(rng, "aa", 60)
    texts += [None, "", "12 34", texts[0], " ".join(near), texts[1] + "\n" + passage, sentence(rng, "aa", 40) + "\n" + passage]
    texts.append("\n".join(sentence(rng, lang, 30) for lang in ["aa", "bb", "cc"]))
    texts += [sentence(rng, "cc", 30) for _ in range(5)]
    rows = [(i, t, None if not t else "cc" if i >= len(texts) - 5 else "aa" if i % 2 == 0 else "bb", "s", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, ""), "stage")
        assert docs.dtypes == spark.createDataFrame([], SCHEMA).dtypes
        left.append({r.doc_id: r for r in docs.collect()})
    language, lines, copies = left
    assert set(range(len(texts))) - set(language) == {clean, clean + 1, clean + 2}
    assert clean + 7 in copies  # three languages, none with half of the letters
    assert all(lines[i].text == texts[i] and i in copies for i in range(clean))
    assert clean + 3 not in lines  # an exact copy has nothing of its own
    assert lines[clean + 5].text == passage and passage not in lines[clean + 6].text
    assert all(r.n_chars == len(r.text) for r in lines.values())
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r.doc_id for r in packed.collect()} == set(copies)


def test_texts_without_any_label_stay(spark):
    texts = ["some words", "слова", "12 34", "", None]
    docs = spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {0, 1}


def test_extra_columns_and_repeated_rows(spark):
    rng = random.Random(3)
    texts = [" ".join(sentence(rng, "aa", 80) for _ in range(2)) for _ in range(3)]
    texts.append(texts[0][: len(texts[0]) // 2] + " " + sentence(rng, "aa", 30))
    rows = [(i, t, "aa", "s", len(t), "x", 1.5, None) for i, t in enumerate(texts) for _ in range(2)]
    docs = spark.createDataFrame(rows, SCHEMA + ", left string, runs double, removed string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, ""), "stage")
        found = docs.collect()
        assert docs.columns[5:] == ["left", "runs", "removed"] and all(tuple(r)[5:] == ("x", 1.5, None) for r in found)
        assert {r.doc_id for r in found} == {0, 1, 2, 3} and len(found) <= len(rows)
    empty = spark.createDataFrame([], docs.schema)
    assert all(stage(spark, empty, "").count() == 0 for _, stage in corpus_pipeline.STAGES)
