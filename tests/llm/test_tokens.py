"""Token counts, packing and SentencePiece ids against the tokenizer libraries."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from plantline.llm import packing, sentencepieces, token_counts
from tests.llm.rows import documents, odd_texts


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(packing.default_tokenizer())


def ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("chunk", [1 << 16, 3])
def test_transducer_counts_equal_the_library(tokenizer, monkeypatch, chunk):
    monkeypatch.setattr(token_counts, "CHUNK", chunk)
    counter = token_counts.counter(packing.default_tokenizer())
    rng = random.Random(1)
    parts = ["a", "b", " ", "  ", "\n", " \n", "\t", "'s", "'ll", "é", "1", "...", "<|endoftext|>", "tion", "the", " ", "漢字", "😀", "\x1c", "ing"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(25)))
        assert counter.count(text) == len(ids(tokenizer, text)), repr(text)


def test_count_tokens_of_odd_rows(spark, tokenizer):
    texts = odd_texts()
    rows = token_counts.count_tokens(documents(spark, texts)).collect()
    want = {i: (len((t or "").encode()), len(ids(tokenizer, t))) for i, t in enumerate(texts)}
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == want
    assert token_counts.count_tokens(documents(spark, [])).count() == 0


def test_plan_uses_every_length_once_and_fills_windows():
    rng = random.Random(2)
    histogram = {n: rng.randrange(1, 40) for n in rng.sample(range(1, 65), 50)}
    taken, filled = {}, {}
    for length, first, last, place, stride in packing.plan(histogram, 64):
        for number in range(first, last + 1):
            assert (length, number) not in taken
            start = taken[length, number] = place + (number - first) * stride
            for token in range(start, start + length):
                assert token not in filled
                filled[token] = True
    assert taken.keys() == {(n, i) for n, count in histogram.items() for i in range(count)}
    assert sorted(filled) == list(range(sum(n * c for n, c in histogram.items())))


def test_packing_is_a_round_trip(spark, tokenizer):
    texts = odd_texts()
    docs = documents(spark, texts)
    pieces = packing.pack_documents(docs, window=64).cache()
    want = {i: np.array([*ids(tokenizer, t), 1], "<u4") for i, t in enumerate(texts)}
    sequences = {r.sequence_id: r.ids for r in packing.packed_sequences(docs, pieces).collect()}
    seen = {i: 0 for i in want}
    for p in pieces.collect():
        part = want[p.doc_id][p.start : p.start + p.length]
        assert p.ids_crc32 == zlib.crc32(part.tobytes()) and p.doc_tokens == len(want[p.doc_id])
        assert sequences[p.sequence_id][p.offset : p.offset + p.length] == part.tolist()
        seen[p.doc_id] += p.length
    assert seen == {i: len(w) for i, w in want.items()}
    assert sorted(len(s) for s in sequences.values())[1:] == [64] * (len(sequences) - 1)
    assert packing.pack_documents(documents(spark, [])).count() == 0


def test_sentencepiece_ids_equal_the_library(spark):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = odd_texts()
    docs = documents(spark, texts)
    want = {i: library.encode(t or "") for i, t in enumerate(texts)}
    encoded = sentencepieces.encode(docs).cache()
    assert {r.doc_id: r.ids for r in encoded.collect()} == want
    assert {r.doc_id: r.text for r in sentencepieces.decode(encoded).collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert sentencepieces.encode(documents(spark, [])).count() == 0


def test_random_words_are_encoded_as_the_library_does(monkeypatch):
    """Also while words are forgotten and met again."""
    monkeypatch.setattr(sentencepieces, "KEPT_WORDS", 300)
    encoder = sentencepieces.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(12)
    parts = ["the", "ing", "a", "e", "tion", " ", " ", " ", "  ", "\n", "\u00fc", "\u4e2d", "12", "!", "_", "\u2581", "\U0001f642", "s", "ee", "aaaa"]
    for _ in range(40):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(50)]
        found = [np.frombuffer(e, np.int32).tolist() for e in encoder.encode(texts)]
        assert found == encoder.library.encode(texts)


def test_decoding_odd_ids(spark):
    rows = spark.createDataFrame([(1, None), (2, []), (3, None)], "doc_id long, ids array<int>")
    assert [r.text for r in sentencepieces.decode(rows.coalesce(1)).orderBy("doc_id").collect()] == ["", "", ""]
    texts = ["", " two  spaces ", "line\nbreak \U0001f642", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    back = sentencepieces.decode(sentencepieces.encode(docs)).orderBy("doc_id").collect()
    assert [r.text for r in back] == [t or "" for t in texts]


def test_batches_are_decoded_in_parts(spark):
    docs = spark.range(3 * sentencepieces.DECODED_ROWS + 7).selectExpr("id as doc_id", "if(id % 5 = 0, null, concat('text ', id)) as text").coalesce(1)
    back = sentencepieces.decode(sentencepieces.encode(docs).checkpoint()).join(docs.withColumnRenamed("text", "given"), "doc_id")
    assert back.where("text = coalesce(given, '')").count() == docs.count()


def test_random_texts_are_packed_with_the_ids_of_the_library(tokenizer):
    encoder = packing.encoder(packing.default_tokenizer())
    rng = random.Random(13)
    parts = ["'s", "'", "don't", " ", "  ", "\n", "\t", "\u00a0", "\u3000", "e\u0301", "\u4e2d", "12", "\u00bd", "_", "!!", "a", "\U0001f642", "<|endoftext|>", "\x85", "\x1c"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 30)))
        assert encoder.ids(text, 1).tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
