"""Language identification that labels the spans of mixed-language texts.

Every word gets a score per language: the log likelihood of its character
trigrams, learned from labelled documents.  The word's script first narrows the
candidates to languages written in it.  The labels of a text are the path
through its words with the highest total, where each change of language costs a
fixed penalty (Viterbi).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.llm.stretches import release_memory

#: Labelled documents per language that the model is fitted on, about.
FIT_DOCUMENTS = 4_000
#: Trigrams are hashed to 2**BITS features, which bounds the model.
BITS = 16
#: Log likelihood that a change of language costs.
SWITCH = 12.0
#: A language is written in a script that holds at least this share of its letters.
SCRIPT_SHARE = 0.01
#: Characters scored at a time.
SEGMENT = 1 << 20

UNKNOWN = "und"

#: First and last code point of each script's ranges; letters outside them are of script 0.
SCRIPTS = [
    ("Latin", 0x0041, 0x024F),
    ("Greek", 0x0370, 0x03FF),
    ("Cyrillic", 0x0400, 0x052F),
    ("Armenian", 0x0530, 0x058F),
    ("Hebrew", 0x0590, 0x05FF),
    ("Arabic", 0x0600, 0x06FF),
    ("Devanagari", 0x0900, 0x097F),
    ("Bengali", 0x0980, 0x09FF),
    ("Tamil", 0x0B80, 0x0BFF),
    ("Thai", 0x0E00, 0x0E7F),
    ("Georgian", 0x10A0, 0x10FF),
    ("Latin", 0x1E00, 0x1EFF),
    ("Kana", 0x3040, 0x30FF),
    ("Han", 0x3400, 0x9FFF),
    ("Hangul", 0xAC00, 0xD7AF),
]
SCRIPT_NAMES = ["other", *dict.fromkeys(name for name, _, _ in SCRIPTS)]


@cache
def _alphabet() -> tuple[np.ndarray, np.ndarray]:
    """By code point: the lower-case letter, 0 for anything else; and the script."""
    letters, scripts = np.zeros(0x110000, np.uint32), np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            low = c.lower()
            letters[code] = ord(low) if len(low) == 1 else code
    for name, first, last in SCRIPTS:
        scripts[first : last + 1] = SCRIPT_NAMES.index(name)
    return letters, scripts


@dataclass
class Words:
    """The words of several texts: their places, trigram features and scripts."""

    features: np.ndarray  # one per letter
    at: np.ndarray  # position of each letter among all characters
    first: np.ndarray  # index of each word's first letter
    script: np.ndarray  # script of each word's first letter
    texts: np.ndarray  # words before each text, and their number


def read_words(texts: list[str]) -> Words:
    alphabet, scripts = _alphabet()
    codes = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32)
    letters = alphabet[codes]
    at = np.flatnonzero(letters)
    wide = letters.astype(np.uint64)
    with np.errstate(over="ignore"):
        mixed = wide[at - 1] * np.uint64(0x9E3779B97F4A7C15) + wide[at] * np.uint64(0xC2B2AE3D27D4EB4F) + wide[at + 1] * np.uint64(0x165667B19E3779F9)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    first = np.flatnonzero(letters[at - 1] == 0)
    borders = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return Words((mixed >> np.uint64(64 - BITS)).astype(np.int64), at, first, scripts[codes[at[first]]], np.searchsorted(at[first], borders))


def in_segments(texts: list[str]) -> Iterator[list[str]]:
    """Groups of whole texts with about SEGMENT characters; a longer text is a group of its own."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > SEGMENT:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # trigram feature x language
    written_in: np.ndarray  # script x language

    def word_scores(self, words: Words) -> np.ndarray:
        scores = np.add.reduceat(self.scores[words.features], words.first, axis=0)
        allowed = self.written_in[words.script]
        # A script that no language uses leaves all of them in play.
        return np.where(allowed | ~allowed.any(axis=1, keepdims=True), scores, -1e6)

    def path(self, scores: np.ndarray) -> np.ndarray:
        """The best language of each word, given the cost of changes."""
        main = int(scores.sum(axis=0).argmax())
        # Stretches in other languages are at most one more than the changes, so none pays if each gains half a change or less.
        gain = np.concatenate((np.zeros((1, scores.shape[1])), np.cumsum(scores - scores[:, [main]], axis=0, dtype=np.float64)))
        if (gain - np.minimum.accumulate(gain, axis=0)).max() <= SWITCH / 2:
            return np.full(len(scores), main)
        total, came = np.zeros(scores.shape[1]), np.empty(scores.shape, np.int16)
        own = np.arange(scores.shape[1], dtype=np.int16)
        for i, word in enumerate(scores):
            best = total.argmax()
            changes = total < total[best] - SWITCH
            came[i] = np.where(changes, best, own)
            total = np.where(changes, total[best] - SWITCH, total) + word
        labels, label = np.empty(len(scores), np.int64), int(total.argmax())
        for i in range(len(scores) - 1, -1, -1):
            labels[i] = label
            label = came[i, label]
        return labels

    def identify(self, texts: list[str]) -> Iterator[tuple[str, float, float, list[dict]]]:
        """Main language, its share of the letters, that of all known languages, and the spans of each text."""
        for group in in_segments(texts):
            words = read_words(group)
            if len(words.first) == 0 or not self.languages:
                yield from [(UNKNOWN, 0.0, 0.0, [])] * len(group)
                continue
            scores = self.word_scores(words)
            ends = np.append(words.first[1:], len(words.at))
            begin, end, letters = words.at[words.first], words.at[ends - 1] + 1, ends - words.first
            offset = 1
            for text, a, b in zip(group, words.texts, words.texts[1:]):
                if a == b:
                    yield UNKNOWN, 0.0, 0.0, []
                else:
                    labels = self.path(scores[a:b])
                    share = np.bincount(labels, letters[a:b], len(self.languages))
                    main = int(share.argmax())
                    sure = self.written_in[words.script[a:b], labels]
                    score, known = (float(letters[a:b][x].sum() / letters[a:b].sum()) for x in (sure & (labels == main), sure))
                    cuts = np.flatnonzero(np.diff(labels, prepend=-1))
                    spans = [
                        {"start": int(begin[a + i] - offset), "end": int(end[a + j - 1] - offset), "lang": self.languages[labels[i]]}
                        for i, j in zip(cuts, [*cuts[1:], b - a])
                    ]
                    yield self.languages[main], score, known, spans
                offset += len(text) + 1


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn trigram and script frequencies from ``doc_id``, ``text`` and ``lang``.

    About ``FIT_DOCUMENTS`` documents per language are read, picked by the hash
    of ``doc_id``.  Rows without text or language are left out.  Only counts per
    feature and language reach the driver.
    """
    labelled = labelled.select("doc_id", "text", F.col("lang").cast("string")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    share = F.element_at(F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, FIT_DOCUMENTS / sizes[lang]))]), F.col("lang")) if languages else F.lit(0.0)
    picked = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, scripts = np.zeros((len(languages), 1 << BITS), np.int64), np.zeros((len(languages), len(SCRIPT_NAMES)), np.int64)
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist())
            for lang in set(langs.tolist()):
                texts = batch.column(0).filter(pa.array(langs == lang)).to_pylist()
                for group in in_segments(texts):
                    words = read_words(group)
                    k = languages.index(lang)
                    features[k] += np.bincount(words.features, minlength=1 << BITS)
                    scripts[k] += np.bincount(words.script, minlength=len(SCRIPT_NAMES))
        both = np.concatenate((features, scripts), axis=1)
        lang, feature = np.nonzero(both)
        yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(feature), pa.array(both[lang, feature])], names=["lang", "feature", "n"])

    counts = np.zeros(((1 << BITS) + len(SCRIPT_NAMES), max(1, len(languages))))
    if languages:
        summed = picked.select("text", "lang").mapInArrow(count, "lang long, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
        rows = summed.toArrow()
        counts[rows["feature"].to_numpy(), rows["lang"].to_numpy()] = rows["n"].to_numpy()
    trigrams, scripts = counts[: 1 << BITS], counts[1 << BITS :]
    likelihood = np.log((trigrams + 0.1) / (trigrams.sum(axis=0) + 0.1 * (1 << BITS)))
    return LanguageModel(languages, likelihood.astype(np.float32), scripts > SCRIPT_SHARE * scripts.sum(axis=0))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Label every text with its main language and its spans by language.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``lang``, ``score`` (the share of letters in words of that
    language, 0 to 1), ``known`` (the share in words of any known language) and
    ``spans`` with ``start``, ``end`` (characters) and ``lang``.  A text that is
    null or has no letter is ``und`` with both shares 0 and no spans, as is
    every text if the model knows no language.  Letters in a script that no
    known language uses are labelled but add nothing to the shares.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))
        for batch in batches:
            found = list(model.identify(batch.column(1).to_pylist()))
            langs, scores, known, spans = zip(*found) if found else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(known, pa.float64()), pa.array(spans, spans_type)],
                names=["doc_id", "lang", "score", "known", "spans"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(label, "doc_id long, lang string, score double, known double, spans array<struct<start: int, end: int, lang: string>>")


def in_known_languages(docs: DataFrame, model: LanguageModel, least: float) -> DataFrame:
    """The rows of ``docs`` whose text has at least the share ``least`` of its letters in languages that the model knows.

    Rows stay where they are and keep all columns.  Null texts and texts without letters go.
    """
    text = docs.columns.index("text")

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in batches:
            known = (known for _, _, known, _ in model.identify([t or "" for t in batch.column(text).to_pylist()]))
            yield batch.filter(pa.array([share >= least and share > 0 for share in known], pa.bool_()))
        release_memory()

    return docs.mapInArrow(chosen, docs.schema)
