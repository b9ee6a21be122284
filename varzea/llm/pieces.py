"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

The automaton holds all pieces of a vocabulary and reads a text once. At each
position it reports every piece that ends there, longest first, by following
its output links. Each report relaxes the best score of that position, so one
pass finds the segmentation with the highest total score. Characters outside
the vocabulary become byte pieces, so decoding gives back the exact text.

No piece continues from a letter into a blank. Text can therefore be encoded
word by word, and common words are remembered, up to a fixed number.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varzea.llm.packing import blocks
from varzea.llm.tables import corpus_table

BLANK = "▁"
CACHED_WORDS = 300_000
_WORDS = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")


class Pieces:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str, cached: int = CACHED_WORDS):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        vocabulary = SentencePieceProcessor(model_file=path)
        self.automaton = ahocorasick.Automaton()
        self.text_of: list[str] = []
        self.byte_of: dict[int, int] = {}
        self.singles: set[str] = set()
        lowest = 0.0
        for i in range(vocabulary.vocab_size()):
            piece = vocabulary.id_to_piece(i)
            special = vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i)
            self.text_of.append("" if special else piece)
            if vocabulary.is_byte(i):
                self.byte_of[i] = int(piece[3:5], 16)
            elif not special:
                score = vocabulary.get_score(i)
                lowest = min(lowest, score)
                self.automaton.add_word(piece, (len(piece), i, score))
                if len(piece) == 1:
                    self.singles.add(piece)
        self.automaton.make_automaton()
        self.id_of_byte = {b: i for i, b in self.byte_of.items()}
        self.outside = lowest - 10  # score of a character without a piece
        self.cached = cached
        self.known: dict[str, bytes] = {}

    def _best(self, word: str) -> bytes:
        size = len(word)
        score, came = [0.0] + [-np.inf] * size, [(0, -1)] * (size + 1)
        reached = 0

        def up_to(end: int) -> None:
            """Lets characters without a piece stand for themselves."""
            nonlocal reached
            while reached < end:
                reached += 1
                if word[reached - 1] not in self.singles:
                    value = score[reached - 1] + self.outside
                    if value > score[reached]:
                        score[reached], came[reached] = value, (reached - 1, -1)

        for last, (length, piece, value) in self.automaton.iter(word):
            end = last + 1
            if end > reached:
                up_to(end)
            value += score[end - length]
            if value > score[end]:
                score[end], came[end] = value, (end - length, piece)
        up_to(size)
        ids: list[int] = []
        while size:
            start, piece = came[size]
            ids += [piece] if piece >= 0 else [self.id_of_byte[b] for b in reversed(word[start:size].encode())]
            size = start
        return np.array(ids[::-1], "<i4").tobytes()

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Piece ids of each text; an empty text has none."""
        split = [_WORDS.findall(BLANK + t.replace(" ", BLANK)) if t else [] for t in texts]
        new = set().union(*split).difference(self.known)
        self.known.update((w, self._best(w)) for w in new)
        for words in split:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<i4")
        if len(self.known) > self.cached:
            for w in new:
                del self.known[w]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids. Bytes that form no character are replaced."""
        if not len(ids):
            return ""
        parts = [bytes([self.byte_of[i]]) if i in self.byte_of else self.text_of[i].encode() for i in ids.tolist()]
        return b"".join(parts).decode("utf-8", "replace").replace(BLANK, " ")[1:]


def _vocabulary(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(``doc_id``, ``ids``) for every row of ``docs``. A null or empty text
    has no ids. ``vocabulary`` is a SentencePiece model file that every worker
    can read; by default one in the folder ``TOKENIZER_DIR``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(_vocabulary(vocabulary))
        for batch in batches:
            for at, block in blocks(batch.column(1).to_pylist()):
                ids = list(pieces.encode(block))
                ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype("int32")
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(block)), lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id bigint, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(``doc_id``, ``ids``, ``text``): the texts that the ids stand for. A
    blank character written as U+2581 in the original comes back as a blank."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(_vocabulary(vocabulary))
        for batch in batches:
            values, ends = batch.column(1).values.to_numpy(), batch.column(1).offsets.to_numpy()
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [pieces.decode(values[a:b]) for a, b in zip(ends[at : at + 500], ends[at + 1 : at + 501])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids array<int>, text string")


def encoded_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, with a checksum of the text decoded from
    them, which shows that nothing was lost."""
    decoded = decode_documents(encode_documents(corpus_table(spark, tables_dir, "documents")))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2("text", 256).alias("text_sha256"), "ids")
