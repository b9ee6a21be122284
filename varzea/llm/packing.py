"""Packing tokenized documents into sequences of fixed length.

Documents are encoded, closed with an end token and packed so that as few
sequences as possible are needed. Only documents longer than a sequence are
cut. Two steps:

1. **Encode.** Each document becomes pieces (position, length, checksum of its
   ids). Texts stay where they are; only these few numbers are shuffled.
2. **Pack.** Pieces are dealt by hash into shards of about 20,000, whatever
   their source, and each shard is packed on its own. At most one sequence per
   shard stays half empty, so sharding costs next to nothing.

Within a shard, lengths are counted in classes. A *pattern* is a set of up to
four classes that fill a sequence. Non-negative least squares finds how often
each pattern should repeat so that together they use up the histogram. The
repeat counts are rounded down, the patterns are filled with real pieces, and
the pieces left over go into the tightest gaps that hold them.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varzea.llm.tables import corpus_table

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
SHARD_PIECES = 20_000
CLASSES = 64
CACHED_WORDS = 1_500_000
BLOCK_CHARS = 2_000_000

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PACKED = PIECES + ", sequence_id bigint, offset bigint"


# A plain word with what may follow it, and how bytes outside printable ASCII
# are written in a byte-level vocabulary (from 256 on, in byte order).
PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([^A-Za-z0-9' \x80-\U0010ffff]*)")
BYTE_NAMES = {b: 256 + i for i, b in enumerate([*range(0, 33), *range(127, 161), 173])}


# Shows whether a tokenizer drops white space, lowers letters and parts words from
# punctuation.
SAMPLE_TEXT = "Hello, WORLD!  Água fria;\nÉtienne said (twice): straße... naïve? Rivers RISE, and fall."


class WordEncoder:
    """Token ids of texts as little-endian unsigned 32-bit bytes.

    The tokenizer drops white space and never joins text across it, so a text's
    ids are those of its blank-separated chunks in a row. Each distinct chunk
    of a block is encoded once; common ones stay cached, up to a fixed number.
    Most chunks are a word and punctuation, which the tokenizer encodes apart:
    for those its model is asked directly, the rest take the full way. With a
    tokenizer that works otherwise, as a sample text shows, whole texts do."""

    def __init__(self, path: str, cached: int = CACHED_WORDS):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.written = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.cached = cached
        self.known: dict[str, bytes] = {"": b""}
        self.marks: dict[str, bytes] = {"": b""}
        self.by_chunk = next(self._by_chunk([SAMPLE_TEXT])) == self._whole(SAMPLE_TEXT)

    def _whole(self, chunk: str) -> bytes:
        return self._bytes(self.tokenizer.encode(chunk, add_special_tokens=False).ids)

    def _bytes(self, ids: list[int]) -> bytes:
        return b"".join([self.written[i] for i in ids])

    def _new(self, chunks: set[str]) -> dict[str, bytes]:
        found, words = {}, {}
        for chunk in chunks:
            plain = PLAIN_WORD.fullmatch(chunk)
            if not plain:
                found[chunk] = self._whole(chunk)
                continue
            word, marks = plain[1].lower(), plain[2]
            if word not in words:
                # Plain letters are written as they are.
                named = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_NAMES)
                words[word] = self._bytes([t.id for t in self.model.tokenize(named)])
            if marks not in self.marks:
                if len(self.marks) > 10_000:
                    self.marks = {"": b""}
                self.marks[marks] = self._whole(marks)
            found[chunk] = words[word] + self.marks[marks]
        return found

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        return self._by_chunk(texts) if self.by_chunk else map(self._whole, texts)

    def _by_chunk(self, texts: list[str]) -> Iterator[bytes]:
        chunks = [t.replace("\n", " ").split(" ") for t in texts]
        new = self._new(set().union(*chunks).difference(self.known))
        self.known |= new
        for words in chunks:
            yield b"".join(map(self.known.__getitem__, words))
        if len(self.known) > self.cached:
            for chunk in new:
                del self.known[chunk]


def blocks(texts: list[str | None], chars: int = BLOCK_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about ``chars`` characters, with the first one's place."""
    first, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size >= chars or i == len(texts) - 1:
            yield first, [x or "" for x in texts[first : i + 1]]
            first, size = i + 1, 0


def encode_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of each document: ``piece`` counts from 0, ``start``
    is the number of the document's ids before it.

    ``tokenizer`` is a tokenizer file that every worker can read; by default
    the word-level BPE in the folder ``TOKENIZER_DIR``. A null text is empty
    and gives one piece that holds the end token."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        end = np.array([END_TOKEN], "<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            ids = batch.column(0).to_pylist()
            texts = batch.column(1)
            for at, block in blocks(texts.to_pylist()):
                for k, tokens in enumerate(encoder.encode(block)):
                    tokens += end
                    for piece, i in enumerate(range(0, len(tokens), 4 * capacity)):
                        part = tokens[i : i + 4 * capacity]
                        rows.append((ids[at + k], piece, i // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ("doc_id", "piece", "start", "length", "ids_crc32")
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pieces, PIECES)


@lru_cache(maxsize=4)
def patterns(classes: int = CLASSES, most: int = 4) -> np.ndarray:
    """Every way to fill a sequence of ``classes`` units with up to ``most``
    pieces: one column per pattern, holding how often each class occurs."""

    def fill(left: int, largest: int, places: int) -> Iterator[tuple[int, ...]]:
        if left == 0:
            yield ()
        elif places:
            for c in range(min(left, largest), -(-left // places) - 1, -1):
                for rest in fill(left - c, c, places - 1):
                    yield (c, *rest)

    found = list(fill(classes, classes, most))
    table = np.zeros((classes, len(found)))
    for j, parts in enumerate(found):
        for c in parts:
            table[c - 1, j] += 1
    return table


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 400) -> np.ndarray:
    """x >= 0 with the smallest ``|a @ x - b|``, by the active-set method: add
    the column that helps most, solve, and step back from negative values."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(rounds):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        if gain.max(initial=-np.inf) <= 1e-7 * max(1.0, np.abs(b).max(initial=0)):
            break
        active[np.argmax(gain)] = True
        while active.any():
            at = np.flatnonzero(active)
            solved = np.linalg.lstsq(a[:, at], b, rcond=None)[0]
            if solved.min() > 1e-10:
                x[:] = 0
                x[at] = solved
                break
            down = solved <= 1e-10
            old = x[at]
            step = np.min(old[down] / np.maximum(old[down] - solved[down], 1e-300))
            x[at] = old + step * (solved - old)
            active[at[x[at] <= 1e-10]] = False
            x[~active] = 0
    return x


class _Shelf:
    """Items by whole size, taken out by the closest size."""

    def __init__(self, items: np.ndarray, sizes: np.ndarray):
        self.at: dict[int, list[int]] = {}
        for i, size in zip(items.tolist(), sizes.tolist()):
            self.at.setdefault(size, []).append(i)
        self.sizes = sorted(self.at)

    def put(self, item: int, size: int) -> None:
        if size not in self.at:
            insort(self.sizes, size)
            self.at[size] = []
        self.at[size].append(item)

    def _take(self, k: int) -> tuple[int, int]:
        size = self.sizes[k]
        item = self.at[size].pop()
        if not self.at[size]:
            del self.at[size], self.sizes[k]
        return item, size

    def largest_up_to(self, size: int) -> tuple[int, int] | None:
        k = bisect_right(self.sizes, size) - 1
        return self._take(k) if k >= 0 else None

    def smallest_from(self, size: int) -> tuple[int, int] | None:
        k = bisect_left(self.sizes, size)
        return self._take(k) if k < len(self.sizes) else None


def pack_lengths(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS, classes: int = CLASSES) -> np.ndarray:
    """The sequence (from 0) of each piece; no sequence exceeds ``capacity``."""
    unit = math.ceil(capacity / classes)
    counts = np.bincount((lengths + unit - 1) // unit, minlength=classes + 1)[1:].astype(float)
    table = patterns(classes)
    repeats = np.floor(nonnegative_least_squares(table, counts) + 1e-9).astype(int)
    waiting = _Shelf(np.arange(len(lengths)), lengths)
    sequence = np.full(len(lengths), -1)
    gaps: list[int] = []
    # Most frequent patterns first. A place takes the longest piece of its
    # class, the last place the longest that still fits. Once a class has run
    # out, the pattern ends and what it had taken goes back.
    for j in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        parts = [c + 1 for c in np.flatnonzero(table[:, j])[::-1] for _ in range(int(table[c, j]))]
        for _ in range(int(repeats[j])):
            left, taken = capacity, []
            for place, c in enumerate(parts):
                found = waiting.largest_up_to(left if place == len(parts) - 1 else min(left, c * unit))
                if found:
                    taken.append(found)
                    left -= found[1]
                if not found or found[1] <= (c - 1) * unit:
                    break
            else:
                sequence[[i for i, _ in taken]] = len(gaps)
                gaps.append(left)
                continue
            for item in taken:
                waiting.put(*item)
            break
    # What is left goes, longest first, where it leaves the smallest gap.
    room = _Shelf(np.arange(len(gaps)), np.array(gaps, int))
    rest = np.flatnonzero(sequence < 0)
    for i in rest[np.argsort(-lengths[rest], kind="stable")]:
        length = int(lengths[i])
        s, gap = room.smallest_from(length) or (len(gaps), capacity)
        if s == len(gaps):
            gaps.append(capacity)
        sequence[i] = s
        room.put(s, gap - length)
    return sequence


def pack_pieces(pieces: DataFrame, shards: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, gapless from 0 in each
    sequence. Equal rows are separate pieces."""

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        local = pack_lengths(rows["length"].to_numpy(), capacity)
        rows = rows.assign(sequence_id=local.astype("int64") * shards + key[0])
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        return rows.drop(columns="_shard")

    dealt = pieces.withColumn("_shard", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shards)))
    return dealt.groupBy("_shard").applyInPandas(pack, PACKED)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encodes and packs all ``docs`` (``doc_id``, ``text``); other columns are
    ignored. An empty table gives no sequences."""
    shards = max(1, math.ceil(docs.count() / SHARD_PIECES))
    return pack_pieces(encode_pieces(docs, tokenizer, capacity), shards, capacity)


def packed_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return pack_documents(corpus_table(spark, tables_dir, "documents"))
