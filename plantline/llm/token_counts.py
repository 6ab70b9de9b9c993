"""Token counts from a byte-pair tokenizer compiled to a deterministic transducer.

Byte-pair encodings have a property that makes them finite-state: the encoding
of a prefix is the encoding of a shorter prefix plus one token, and a sequence
of tokens is an encoding exactly if each neighbouring pair is one.  A state
therefore only needs the starts from which a token may still grow, with the
token before each.  Every transition carries the change in the token count.
States are built when a text first needs them.

Long texts are read in chunks.  The transducer is back in its start state at
every stretch boundary, so a chunk acts on any entry state through the open
text at its two ends and the count between them.  These maps compose
associatively and are combined pairwise, like a parallel prefix scan.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache, lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.llm.stretches import Kept, stretches

#: The split pattern of byte-level BPE tokenizers.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters read as one chunk.
CHUNK = 1 << 16
#: States kept before the transducer is built anew.
MOST_STATES = 200_000

COUNTED = "doc_id long, n_bytes long, n_tokens long"


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class CountingTransducer:
    """Reads the bytes of one piece and emits how many tokens it has."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        letters = byte_alphabet()
        self.ranks = {tuple(pair): i for i, pair in enumerate(merges)}
        self.letters = [letters[b] for b in range(256)]
        self.children: list[dict[str, int]] = [{}]
        self.token: list[str | None] = [None]
        for token in vocabulary:
            if all(c in letters.values() for c in token) if len(token) == 1 else self.encode(token) == [token]:
                self._add(token)
        self.fits = lru_cache(MOST_STATES)(lambda left, right: self.encode(left + right) == [left, right])
        self._reset()

    def _add(self, token: str) -> None:
        node = 0
        for c in token:
            if c not in self.children[node]:
                self.children[node][c] = len(self.children)
                self.children.append({})
                self.token.append(None)
            node = self.children[node][c]
        self.token[node] = token

    def encode(self, letters: str) -> list[str]:
        """Plain byte-pair merging, for short strings."""
        parts = list(letters)
        while len(parts) > 1:
            rank, i = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _reset(self) -> None:
        # A state lists (vocabulary node, token before the start, tokens up to the start less tokens so far).
        start = ((0, None, 0),)
        self.states, self.numbers = [start], {start: 0}
        self.steps: list[dict[int, tuple[int, int]]] = [{}]

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        letter, grown, last, emitted = self.letters[byte], [], None, 0
        for node, before, tokens in self.states[state]:
            child = self.children[node].get(letter)
            if child is None:
                continue
            grown.append((child, before, tokens))
            token = self.token[child]
            if token is not None and (before is None or self.fits(before, token)):
                last, emitted = token, tokens + 1
        reached = tuple((node, before, tokens - emitted) for node, before, tokens in grown if self.children[node]) + ((0, last, 0),)
        number = self.numbers.setdefault(reached, len(self.states))
        if number == len(self.states):
            self.states.append(reached)
            self.steps.append({})
        self.steps[state][byte] = number, emitted
        return number, emitted

    def count(self, piece: bytes) -> int:
        if len(self.states) > MOST_STATES:
            self._reset()
        state = total = 0
        steps = self.steps
        for byte in piece:
            step = steps[state].get(byte) or self._compile(state, byte)
            state = step[0]
            total += step[1]
        return total


def read_vocabulary(path: str) -> tuple[dict[str, int], list[tuple[str, str]]]:
    """Token ids and merges, best first, of a ``tokenizers`` BPE file."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    return model["vocab"], [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]


class TokenCounter:
    """Counts the tokens of whole texts as the tokenizer of ``path`` encodes them."""

    def __init__(self, path: str):
        self.transducer = CountingTransducer(*read_vocabulary(path))
        with open(path, encoding="utf-8") as file:
            added = [regex.escape(t["content"]) for t in json.load(file)["added_tokens"]]
        self.added = regex.compile("|".join(sorted(added, key=len, reverse=True))) if added else None
        self.kept = Kept(self._count_stretch)

    def _count_stretch(self, stretch: str) -> int:
        return sum(self.transducer.count(piece.encode()) for piece in PIECES.findall(stretch))

    def _count_between(self, text: str) -> int:
        """Tokens of text that stands between two boundaries."""
        first, *others = stretches(text)
        return self._count_stretch(first) + sum(map(self.kept.__getitem__, others))

    def _chunk_map(self, chunk: str) -> tuple[str, int, str] | str:
        """Open text, tokens between, open text; only text if no boundary lies inside."""
        parts = stretches(chunk)
        if len(parts) == 1 or (len(parts) == 2 and not parts[1]):
            return chunk
        # The last stretch may go on in the next chunk, also where it is a lone space.
        return parts[0], sum(map(self.kept.__getitem__, parts[1:-1])), " " + parts[-1]

    def _compose(self, left, right):
        if isinstance(left, str) and isinstance(right, str):
            return left + right
        if isinstance(left, str):
            return left + right[0], right[1], right[2]
        if isinstance(right, str):
            return left[0], left[1], left[2] + right
        return left[0], left[1] + self._count_between(left[2] + right[0]) + right[1], right[2]

    def _count_plain(self, text: str) -> int:
        if len(text) <= CHUNK:
            return self._count_between(text) if text else 0
        maps = [self._chunk_map(text[i : i + CHUNK]) for i in range(0, len(text), CHUNK)]
        while len(maps) > 1:
            maps = [self._compose(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        whole = maps[0]
        if isinstance(whole, str):
            return self._count_between(whole)
        return self._count_between(whole[0]) + whole[1] + self._count_between(whole[2])

    def count(self, text: str) -> int:
        if self.added is None or not self.added.search(text):
            return self._count_plain(text)
        return len(self.added.findall(text)) + sum(map(self._count_plain, self.added.split(text)))


@cache
def counter(path: str) -> TokenCounter:
    """One compiled tokenizer per Python worker."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text.

    ``tokenizer`` is the path of a byte-level BPE file of the ``tokenizers``
    library; by default ``byte_bpe_50k.json`` in the folder that
    ``TOKENIZER_DIR`` names.  Counts equal that library's, without tokens added
    around the text; its special strings inside a text count as one token.  A
    null text counts as empty: no bytes, no tokens.  Other columns are ignored.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count
        for batch in batches:
            tokens = pa.array([count(text.as_py()) for text in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), tokens], names=["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(counts, COUNTED)
