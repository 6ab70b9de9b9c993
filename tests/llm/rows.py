"""Small made-up documents for the corpus tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, digest string, part int"


def documents(spark, texts):
    """Rows with clashing extra columns, as user tables may have them."""
    return spark.createDataFrame([(i, t, "en", "x", 7) for i, t in enumerate(texts)], SCHEMA)


def odd_texts() -> list[str | None]:
    """Null, empty, blank, repeated, very long and unusual texts."""
    rng = random.Random(5)
    words = ["alpha", "Beta", "gamma,", "δέλτα", "it's", "42", "naïve", "日本語", "<|endoftext|>", "", "\t", "🙂"]
    mixed = [" ".join(rng.choices(words, k=n)) for n in (1, 2, 3, 5, 40, 200)]
    return [None, "", " ", "\n\n", "word", "word", *mixed, mixed[-1], "x" * 5000, "long words " * 3000, "a\n  b \n\tc", "  lead and trail  "]
