"""Pack tokenized documents into fixed-length training sequences.

A document gives one piece per full window and one remainder.  Remainders are
combined so that they fill windows exactly: all shallow combinations of up to
two lengths that add up to a window are enumerated, non-negative least squares
finds how often each should occur so that together they use up the histogram
of lengths, and the counts are rounded down to what is there.  Lengths left
over are laid end to end and cut at the window borders.  Only the histogram
reaches the driver; documents find their place from their number among those
of equal length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.llm.numbering import number_in_group
from plantline.llm.storage import cut, stored
from plantline.llm.token_counts import byte_alphabet, read_vocabulary

#: The split pattern of byte-level BPE tokenizers, in a form that never goes back within a run of characters.
SPLIT = r"'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
#: Most copies of one length in a combination.
DEPTH = 3
#: Passes of the least-squares solver over all combinations.
SWEEPS = 60
#: Up to this many documents whose remainder is cut (about 100 bytes each) are broadcast; beyond it Spark shuffles.
BROADCAST_CUTS = 500_000

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class TokenEncoder:
    """Ids of whole texts by a byte-level BPE file of the ``tokenizers`` library.

    Where the file ranks its merges by token id, as usual, texts without special
    strings go through ``tiktoken``, which gives the same ids in less time.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.encode_plain = self._by_rank(path) or self._encode

    def _by_rank(self, path: str):
        import tiktoken

        vocabulary, merges = read_vocabulary(path)
        merged = [vocabulary[left + right] for left, right in merges]
        if merged != sorted(merged):
            return None
        byte = {letter: b for b, letter in byte_alphabet().items()}
        ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in self.special}
        return tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def ids(self, text: str, end_id: int) -> np.ndarray:
        """Unsigned 32-bit ids of the text, then ``end_id``."""
        ids = self._encode(text) if any(s in text for s in self.special) else self.encode_plain(text)
        ids.append(end_id)
        return np.array(ids, "<u4")


@cache
def encoder(path: str) -> TokenEncoder:
    """One tokenizer per Python worker."""
    return TokenEncoder(path)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def combinations(lengths: list[int], window: int) -> list[dict[int, int]]:
    """All ways to fill ``window`` exactly with up to ``DEPTH`` copies each of one or two lengths."""
    present, found = set(lengths), []
    for a in sorted(present):
        for i in range(1, DEPTH + 1):
            rest = window - i * a
            if rest == 0:
                found.append({a: i})
            for j in range(1, DEPTH + 1):
                if rest > 0 and rest % j == 0 and rest // j > a and rest // j in present:
                    found.append({a: i, rest // j: j})
    return found


def solve_counts(histogram: dict[int, int], combos: list[dict[int, int]]) -> list[float]:
    """Non-negative repeat counts whose used lengths are nearest to the histogram (coordinate descent)."""
    rest = {length: float(n) for length, n in histogram.items()}
    repeats = [0.0] * len(combos)
    for _ in range(SWEEPS):
        moved = 0.0
        for c, combo in enumerate(combos):
            gain = sum(n * rest[length] for length, n in combo.items()) / sum(n * n for n in combo.values())
            step = max(gain, -repeats[c])
            repeats[c] += step
            moved = max(moved, abs(step))
            for length, n in combo.items():
                rest[length] -= n * step
        if moved < 0.5:
            break
    return repeats


def plan(histogram: dict[int, int], window: int) -> list[tuple[int, int, int, int, int]]:
    """Where pieces go, by length and number among pieces of that length.

    Rows are ``(length, first, last, place, stride)``: the pieces numbered from
    ``first`` to ``last`` start at token ``place + (number - first) * stride``
    of all sequences laid end to end.
    """
    left, used, slots, sequences = dict(histogram), dict.fromkeys(histogram, 0), [], 0
    combos = combinations(list(histogram), window)
    wanted = solve_counts(histogram, combos)
    by_need = sorted(range(len(combos)), key=lambda c: -wanted[c])
    for limited in (True, False):  # first the solved counts, then whatever still fits
        for c in by_need:
            times = min(left[length] // n for length, n in combos[c].items())
            times = min(times, int(wanted[c])) if limited else times
            if times == 0:
                continue
            offset = 0
            for length, n in combos[c].items():
                for _ in range(n):
                    slots.append((length, used[length], used[length] + times - 1, sequences * window + offset, window))
                    used[length] += times
                    left[length] -= times
                    offset += length
            sequences += times
    place = sequences * window
    for length, n in sorted(left.items(), reverse=True):
        if n:
            slots.append((length, used[length], used[length] + n - 1, place, length))
            place += n * length
    return slots


def _crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.tobytes())


def token_pieces(docs: DataFrame, tokenizer: str | None, window: int, end_id: int) -> DataFrame:
    """One row per full window of each document and one for its remainder."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer or default_tokenizer()).ids
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py(), end_id)
                for start in range(0, len(ids), window):
                    part = ids[start : start + window]
                    rows.append((doc_id, start, len(part), _crc(part), len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5, names=PIECE_COLUMNS)

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(pieces, PIECE)


PIECE_COLUMNS = [column.split()[0] for column in PIECE.split(", ")]
PLACED = f"{PIECE}, sequence_id long, offset long"


def cut_remainders(docs: DataFrame, crossing: DataFrame, tokenizer: str | None, window: int, end_id: int) -> DataFrame:
    """Split the pieces that cross a window border in two, with a checksum each."""

    def halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer or default_tokenizer()).ids
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                ids, border = encode(r["text"], end_id), r["start"] + window - r["offset"]
                for start, end, sequence, offset in (
                    (r["start"], border, r["sequence_id"], r["offset"]),
                    (border, r["start"] + r["length"], r["sequence_id"] + 1, 0),
                ):
                    rows.append((r["doc_id"], start, end - start, _crc(ids[start:end]), len(ids), sequence, offset))
            columns = zip(*rows) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=[*PIECE_COLUMNS, "sequence_id", "offset"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(crossing, "doc_id").mapInArrow(halves, PLACED)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Place every token of every document in a sequence of at most ``window`` tokens.

    ``docs`` needs a unique ``doc_id`` and ``text``; other columns are ignored.
    A document is its ids by ``tokenizer`` (see :func:`default_tokenizer`), then
    ``end_id``; a null or empty text is ``end_id`` alone.  All sequences are
    full except the last one.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` in the
    document's ids, ``ids_crc32`` of the ids as little-endian 32-bit numbers,
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  An empty
    table gives no pieces.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, tokenizer, window, end_id), "token-pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = spark.createDataFrame(
        plan(histogram, window), "length long, first long, last long, place long, stride long"
    )
    place = F.col("place") + (F.col("nth") - F.col("first")) * F.col("stride")
    placed = cut(
        number_in_group(pieces, sum(histogram.values()), "length", ["doc_id", "start"])
        .join(F.broadcast(slots), "length")
        .where("nth between first and last")
        .withColumn("place", place)
        .selectExpr(*PIECE_COLUMNS, f"place div {window} as sequence_id", f"place % {window} as offset")
    )
    crosses = F.col("offset") + F.col("length") > window
    crossing = placed.where(crosses).select("doc_id", "start", "length", "sequence_id", "offset")
    if crossing.count() <= BROADCAST_CUTS:
        crossing = F.broadcast(crossing)
    return placed.where(~crosses).unionByName(cut_remainders(docs, crossing, tokenizer, window, end_id))


def packed_sequences(docs: DataFrame, pieces: DataFrame, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """``sequence_id`` and its token ``ids``, unpadded, from the pieces of :func:`pack_documents`."""

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer or default_tokenizer()).ids
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                ids = encode(r["text"], end_id)
                out += [(p["sequence_id"], p["offset"], ids[p["start"] : p["start"] + p["length"]].tolist()) for p in r["pieces"]]
            sequence, offset, ids = zip(*out) if out else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(sequence, pa.int64()), pa.array(offset, pa.int64()), pa.array(ids, pa.list_(pa.int64()))],
                names=["sequence_id", "offset", "ids"],
            )

    by_doc = pieces.groupBy("doc_id").agg(F.collect_list(F.struct("sequence_id", "offset", "start", "length")).alias("pieces"))
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    parts = texts.join(by_doc, "doc_id").mapInArrow(slices, "sequence_id long, offset long, ids array<long>")
    in_order = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return parts.groupBy("sequence_id").agg(F.flatten(in_order["ids"]).alias("ids"))
