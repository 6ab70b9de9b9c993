"""SentencePiece encoding and decoding over the lattice of each word's pieces.

Pieces never cross from a character to a following space or over a line break,
so texts are cut into words there and each distinct word is encoded once.  The
substrings of all words of a batch are matched with the piece table by hash; the
matches are the edges of the words' lattices.  For a byte-pair model the path
through a lattice is defined by merges: of the edges that join two neighbours the
best-scored one is taken, leftmost first, until none is left.  (The path with
the highest total score is another one.)  All words take their merges together,
as array operations.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.llm.shingles import SEGMENT, hash_powers, mix

SPACE = "▁"  # how pieces write a space
#: Longer words are encoded by the library, one by one.
LONGEST_WORD = 64
#: Characters of text encoded together, about.
GROUP = 1 << 20
#: Encoded words kept between groups, per generation; two generations live at a time.
KEPT_WORDS = 80_000
#: Rows decoded together.
DECODED_ROWS = 500

NONE = np.iinfo(np.int32).max  # the rank of a merge that no piece allows


def split_words(text: str) -> list[str]:
    """The words of a text with spaces written as in pieces; line breaks stand alone."""
    if not text:
        return []
    words = []
    # A text's own U+2581 counts as a space.
    for n, line in enumerate((" " + text.replace(SPACE, " ")).split("\n")):
        if n:
            words.append("\n")
        first, *others = line.split(" ")
        if first:
            words.append(first)
        gap = SPACE
        for word in others:
            if word:
                words.append(gap + word)
                gap = SPACE
            else:
                gap += SPACE
        if len(gap) > 1:  # spaces at the end of the line
            words.append(gap[1:])
    return words


class PieceEncoder:
    """Encodes words with the pieces of a byte-pair model with byte fallback."""

    def __init__(self, path: str):
        import sentencepiece

        self.library = sp = sentencepiece.SentencePieceProcessor(model_file=path)
        plain = [i for i in range(len(sp)) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        pieces = [sp.id_to_piece(i) for i in plain]
        codes, starts, ends = self._letters(pieces)
        hashes = self._hashes(codes, starts, ends)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(plain, np.int32)[order]
        # Merges are ranked from the best score; every piece has a score of its own.
        rank = np.argsort(np.argsort([-sp.get_score(i) for i in plain], kind="stable")).astype(np.int32)
        self.ranks = rank[order]
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # A line break in front keeps the library's own leading space away from a word.
        self.lead = len(sp.encode("\n"))
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    @staticmethod
    def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ends = np.cumsum([len(w) for w in words])
        return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), np.concatenate(([0], ends[:-1])), ends

    @staticmethod
    def _sums(codes: np.ndarray) -> np.ndarray:
        up, _ = hash_powers()
        return np.concatenate(([np.uint64(0)], np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)) * up[: len(codes)], dtype=np.uint64)))

    def _hashes(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, sums: np.ndarray | None = None) -> np.ndarray:
        sums = self._sums(codes) if sums is None else sums
        return mix((sums[ends] - sums[starts]) * hash_powers()[1][starts] + (ends - starts).astype(np.uint64))

    def _match(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in the piece table of each substring, and whether it is there."""
        wanted = self._hashes(sums, starts, ends, sums)
        at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
        return at, self.hashes[at] == wanted

    def _merge_ranks(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        at, found = self._match(sums, starts, ends)
        return np.where(found, self.ranks[at], NONE)

    def encode_short(self, words: list[str]) -> Iterator[bytes]:
        """Ids of each word as 32-bit numbers; at most SEGMENT characters in all."""
        codes, first, last = self._letters(words)
        sums = self._sums(codes)
        starts = np.arange(len(codes))
        ends, word = starts + 1, np.repeat(np.arange(len(words)), last - first)
        following = np.append(word[1:] == word[:-1], False)
        ranks = np.full(len(codes), NONE, np.int32)
        ranks[following] = self._merge_ranks(sums, starts[following], ends[following] + 1)
        done = []
        while len(starts):
            heads = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(ranks, heads)
            sizes = np.diff(heads, append=len(word))
            active = np.repeat(best < NONE, sizes)
            done.append((starts[~active], ends[~active]))
            starts, ends, word, ranks = starts[active], ends[active], word[active], ranks[active]
            if not len(starts):
                break
            wanted = np.repeat(best[best < NONE], sizes[best < NONE])
            hits = np.flatnonzero(ranks == wanted)
            left = hits[np.diff(word[hits], prepend=-1) != 0]  # the leftmost of each word
            ends[left] = ends[left + 1]
            keep = np.ones(len(starts), bool)
            keep[left + 1] = False
            starts, ends, word, ranks = starts[keep], ends[keep], word[keep], ranks[keep]
            merged = left - np.arange(len(left))
            changed = np.concatenate((merged, merged[merged > 0] - 1))
            has_next = np.append(word[1:] == word[:-1], False)[changed]
            ranks[changed] = NONE
            joined = changed[has_next]
            ranks[joined] = self._merge_ranks(sums, starts[joined], ends[joined + 1])
        starts, ends = (np.concatenate(c) for c in zip(*done))
        order = np.argsort(starts)
        starts, ends = starts[order], ends[order]
        at, found = self._match(sums, starts, ends)
        ids, cuts = self.ids[at], np.searchsorted(starts, np.append(first, len(codes)))
        spelled = set((np.searchsorted(cuts, np.flatnonzero(~found), side="right") - 1).tolist())
        flat = ids.tobytes()
        for n, (a, b) in enumerate(zip(cuts.tolist(), cuts[1:].tolist())):
            if n in spelled:  # characters without a piece become bytes
                parts = [[i] if ok else [self.byte_ids[x] for x in chr(codes[s]).encode()] for i, ok, s in zip(ids[a:b].tolist(), found[a:b], starts[a:b])]
                yield np.array([i for part in parts for i in part], np.int32).tobytes()
            else:
                yield flat[4 * a : 4 * b]

    def learn(self, words: set[str]) -> None:
        """Make sure that all ``words`` are known; those not used for long are forgotten."""
        if len(self.known) > KEPT_WORDS:
            self.known, self.older = {}, self.known
        new, size = [], 0
        missing = words - self.known.keys()
        again = missing & self.older.keys()
        self.known.update(zip(again, map(self.older.__getitem__, again)))
        for word in missing - again:
            if len(word) > LONGEST_WORD:
                self.known[word] = np.array(self.library.encode("\n" + word)[self.lead :], np.int32).tobytes()
                continue
            if size + len(word) > SEGMENT:
                self.known.update(zip(new, self.encode_short(new)))
                new, size = [], 0
            new.append(word)
            size += len(word)
        if new:
            self.known.update(zip(new, self.encode_short(new)))

    def encode(self, texts: list[str]) -> list[bytes]:
        words = [split_words(text) for text in texts]
        with np.errstate(over="ignore"):
            self.learn(set().union(*words))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]

    def spellings(self) -> list[bytes]:
        """What each id stands for in a text."""
        sp = self.library
        return [
            b"" if sp.is_control(i) else bytes([int(sp.id_to_piece(i)[3:5], 16)]) if sp.is_byte(i) else sp.id_to_piece(i).replace(SPACE, " ").encode()
            for i in range(len(sp))
        ]


@cache
def piece_encoder(path: str | None) -> PieceEncoder:
    """One model per Python worker."""
    return PieceEncoder(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encode(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id`` and the SentencePiece ``ids`` of every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``model`` is the path of a byte-pair model with byte fallback; by default
    ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.  Ids
    equal those of the library without begin and end tokens.  Characters without
    a piece become bytes.  A null or empty text has no ids.
    """

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in batches:
            begin = size = 0
            lengths = [len(t.as_py()) for t in batch.column(1)]
            for end, length in enumerate(lengths, 1):
                size += length
                if size >= GROUP or end == len(lengths):
                    encoded = encoder.encode(batch.column(1)[begin:end].to_pylist())
                    offsets = np.cumsum([0, *(len(e) // 4 for e in encoded)]).astype(np.int32)
                    lists = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(encoded), np.int32))
                    yield pa.RecordBatch.from_arrays([batch.column(0)[begin:end], lists], names=["doc_id", "ids"])
                    begin, size = end, 0

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(ids, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` they stand for.

    Bytes that are no UTF-8 become replacement characters; null ids give an
    empty text.
    """

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = pa.array(piece_encoder(model).spellings(), pa.large_binary())
        for batch in (whole.slice(n, DECODED_ROWS) for whole in batches for n in range(0, len(whole), DECODED_ROWS)):
            ids = batch.column(1)
            # The spellings of all ids lie end to end in one buffer, which is cut where texts end.
            _, places, letters = spelled.take(ids.flatten()).buffers()
            last = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
            cuts = np.frombuffer(places, np.int64)[last].tolist() if last[-1] else [0] * len(last)
            letters = memoryview(letters) if last[-1] else b""
            # The first space is the one that encoding put in front.
            text = [bytes(letters[a:b]).removeprefix(b" ").decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(text, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(texts, "doc_id long, ids array<int>, text string")
