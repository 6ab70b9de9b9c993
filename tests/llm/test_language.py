"""Language spans: learning, script narrowing, switching penalty and odd rows."""

from __future__ import annotations

import itertools
import random

import numpy as np

from plantline.llm import language
from tests.llm.rows import documents, odd_texts

#: Made-up languages: each writes words from its own syllables.
SYLLABLES = {"aa": ["tion", "the", "ing", "er"], "bb": ["eau", "oi", "que", "é"], "cc": ["жи", "ва", "ло", "ня"]}


def sentence(rng, lang, words=30):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words))


def labelled(spark, n=40):
    rng = random.Random(8)
    rows = [(i, sentence(rng, lang), lang) for i, lang in enumerate(sorted(SYLLABLES) * n)]
    return spark.createDataFrame([*rows, (-1, None, "aa"), (-2, "the", None)], "doc_id long, text string, lang string")


def test_held_out_texts_and_mixed_spans(spark):
    rng = random.Random(9)
    model = language.fit_languages(labelled(spark))
    assert model.languages == ["aa", "bb", "cc"]
    texts = [sentence(rng, lang) for lang in "aa bb cc".split() for _ in range(20)]
    mixed = sentence(rng, "aa", 20) + ". " + sentence(rng, "bb", 40)
    rows = {r.doc_id: r for r in language.identify_languages(documents(spark, [*texts, mixed]), model).collect()}
    assert [rows[i].lang for i in range(60)] == ["aa"] * 20 + ["bb"] * 20 + ["cc"] * 20
    spans = rows[60].spans
    assert [s.lang for s in spans] == ["aa", "bb"] and rows[60].lang == "bb" and 0.5 < rows[60].score < 1
    assert mixed[spans[0].start : spans[0].end] + ". " + mixed[spans[1].start : spans[1].end] == mixed


def test_odd_rows(spark):
    texts = [*odd_texts(), "123 !?", "λόγος"]
    rows = {r.doc_id: r for r in language.identify_languages(documents(spark, texts), language.fit_languages(labelled(spark))).collect()}
    for i, text in enumerate(texts):
        has_letter = any(c.isalpha() for c in text or "")
        assert (rows[i].lang != "und") == has_letter and 0 <= rows[i].score <= 1
    assert rows[len(texts) - 1].score == 0  # no known language is written in Greek
    nothing = language.fit_languages(documents(spark, []))
    assert language.identify_languages(documents(spark, ["the"]), nothing).first().lang == "und"


def test_path_is_the_best_of_all():
    rng = np.random.default_rng(10)
    model = language.LanguageModel(["aa", "bb", "cc"], np.zeros((1, 3)), np.ones((1, 3), bool))
    # Two stretches that each gain less than a change costs, but more together.
    close = np.array([[0, 10, -11], [0, -11, 10]], float)
    for scores in [close, *(rng.normal(0, spread, (6, 3)) for spread in (12, 5) for _ in range(40))]:

        def total(path):
            return sum(scores[i, k] for i, k in enumerate(path)) - language.SWITCH * sum(a != b for a, b in zip(path, path[1:]))

        best = max(itertools.product(range(3), repeat=len(scores)), key=total)
        assert np.isclose(total(model.path(scores)), total(best))
