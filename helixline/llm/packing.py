"""Packing documents into training sequences of one length.

A document goes to the open window, or a new one, for which the squared numbers of open windows
per fill level add up to the least. That keeps windows of every level at hand, so later
documents find one that they fill exactly, and few documents are cut.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixline.llm.storage import TEXT_ROWS, stored
from helixline.llm.words import WordIds, in_batches, kept_in_worker, library_encoder

OPEN_WINDOWS = 1000  # windows that a task keeps open at most

# A piece of a document: the document's id, ids before the piece, all ids of the document, the piece's ids.
Piece = tuple[int | None, int, int, np.ndarray]


class Packer:
    """Windows of ``length`` tokens in the making. ``full`` holds those that are done, as lists of pieces."""

    def __init__(self, length: int = 2048, most_open: int = OPEN_WINDOWS):
        self.length, self.most_open = length, most_open
        self.levels = np.zeros(length + 1, np.int64)  # open windows by their number of tokens
        self.windows: list[list[list[Piece]]] = [[] for _ in range(length + 1)]
        self.full: list[list[Piece]] = []

    def add(self, name: int | None, ids: np.ndarray) -> None:
        """Place a document. What exceeds whole windows goes to the level with the least sum of squares."""
        over = len(ids) % self.length
        for start in range(0, len(ids) - over, self.length):
            self.full.append([(name, start, len(ids), ids[start : start + self.length])])
        if over:
            level = self._choose(over)
            window = self.windows[level].pop() if level else []
            self.levels[level] -= level > 0
            window.append((name, len(ids) - over, len(ids), ids[len(ids) - over :]))
            self._put(window, level + over)
            if self.levels.sum() > self.most_open:
                self.close(self.most_open // 2)

    def _choose(self, size: int) -> int:
        """The level whose window, with ``size`` more tokens, changes the sum of squares the least; the fullest of equals."""
        levels = self.levels
        # A window that leaves level a for level b changes the sum by 2 * (n[b] - n[a] + 1); a full one leaves the sum, a new one joins it.
        change = 2 * (levels[size:] - levels[: self.length + 1 - size] + 1)
        change[-1] -= 1
        change[0] = 2 * levels[size] + 1
        change[1:][levels[1 : self.length + 1 - size] == 0] = np.iinfo(np.int64).max
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def _put(self, window: list[Piece], size: int) -> None:
        if size == self.length:
            self.full.append(window)
        else:
            self.windows[size].append(window)
            self.levels[size] += 1

    def close(self, keep: int = 0) -> None:
        """Fill the fullest windows with the content of the emptiest until ``keep`` are open.

        The very last one is cut into sequences whose lengths are powers of two.
        """
        waiting = [(size, window) for size in np.flatnonzero(self.levels) for window in self.windows[size]]
        for size in np.flatnonzero(self.levels):
            self.windows[size] = []
        self.levels[:] = 0
        low, high = 0, len(waiting) - 1
        size, window = waiting[high] if waiting else (0, [])
        while high - low >= max(keep, 1):
            pieces = waiting[low][1]
            name, start, total, ids = pieces.pop()
            cut = max(len(ids) - (self.length - size), 0)
            window.append((name, start + cut, total, ids[cut:]))
            size += len(ids) - cut
            if cut:
                pieces.append((name, start, total, ids[:cut]))
            if not pieces:
                low += 1
            if size == self.length:
                self.full.append(window)
                high -= 1
                size, window = waiting[high] if high >= low else (0, [])
        for at in range(low, high + 1):
            pieces = waiting[at][1]
            size = sum(len(ids) for *_, ids in pieces)
            if keep:
                self._put(pieces, size)
            else:
                self.full += _powers(pieces, size)


def _powers(pieces: list[Piece], size: int) -> Iterator[list[Piece]]:
    """Cut a window into windows whose lengths are the powers of two that make up ``size``."""
    pieces = pieces[::-1]
    for bit in reversed(range(int(size).bit_length())):
        room, window = size & 1 << bit, []
        while room:
            name, start, total, ids = pieces.pop()
            window.append((name, start, total, ids[:room]))
            if len(ids) > room:
                pieces.append((name, start + room, total, ids[room:]))
            room -= min(room, len(ids))
        if window:
            yield window


def pack(docs: DataFrame, tokenizer_file: str, end: int, length: int = 2048) -> DataFrame:
    """Pack the token ids of ``docs(doc_id, text)`` into sequences of ``length`` without padding.

    Each row is a piece of a document: ``start``, the document's ids before it; ``ids``, its own as
    little-endian unsigned 32-bit integers; ``doc_tokens``, all ids of the document; and its place, ``sequence_id``
    and ``offset``. ``end`` follows each document, so null and empty texts have one id. Each task packs
    the documents it reads. Its last, unfilled window becomes sequences of 2^k ids, the only shorter ones.

    The tokenizer must drop white space, as those with word ends do. Repeated rows are packed as often as they occur;
    a null ``doc_id`` stays null, and other columns are not used.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def load() -> WordIds:
        from tokenizers import Tokenizer

        return WordIds(library_encoder(Tokenizer.from_str(definition)), white_space=True)

    known = kept_in_worker(docs.sparkSession, load)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, sequence = known(), Packer(length), TaskContext.get().partitionId() << 33
        names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]

        def done() -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for window in packer.full:
                offset = 0
                for name, start, total, ids in window:
                    rows.append((name, start, ids.astype("<u4").tobytes(), total, sequence, offset))
                    offset += len(ids)
                sequence += 1
            packer.full = []
            columns = list(zip(*rows, strict=True)) or [()] * 6
            return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if at == 2 else pa.int64()) for at, c in enumerate(columns)], names)

        for batch in batches:
            doc_ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").fill_null("")
            for part in in_batches(texts):
                ((ids, counts),) = encoder(texts[part])
                ends = np.cumsum(counts)
                for name, last, count in zip(doc_ids[part], ends.tolist(), counts.tolist(), strict=True):
                    packer.add(name, np.append(ids[last - count : last], end))
                yield done()
        packer.close()
        yield done()

    return docs.select("doc_id", "text").mapInArrow(packed, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens and tell which ids lie where."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = stored(pack(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer, end=1), "sequences", TEXT_ROWS)
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
