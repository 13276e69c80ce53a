"""SentencePiece encoding and decoding; words of one length advance together.

Unigram models define the pieces of a word as those with the highest total score, which a Viterbi
search finds. BPE models define them by merges: the two neighbours whose union scores highest become
one piece, again and again. No search over totals repeats that, so their words are merged instead.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from helixline.llm.shingles import mix

_BASE = np.uint64(0x9E3779B97F4A7C15)
_CELLS = 1 << 18  # characters of equal-length words that advance together, and pieces looked up at once
_LONG = 400  # characters of a word from which on its merges wait in a heap
_WORDS = 200_000  # distinct words whose pieces a task remembers before it starts afresh


class Pieces:
    """A vocabulary: pieces sorted by hash, their scores, and the bytes each id stands for."""

    def __init__(self, pieces: list[tuple[str, float, int]], is_bpe: bool):
        normal = {i for i, (_, _, kind) in enumerate(pieces) if kind in (1, 4)}
        self.merged = {pieces[i][0]: pieces[i][1] for i in normal} if is_bpe else {}
        ids = np.array(sorted(normal, key=lambda i: _hash_of(pieces[i][0])))
        self.keys = np.array([_hash_of(pieces[i][0]) for i in ids], np.uint64)
        self.ids, self.scores = ids.astype(np.int32), np.array([pieces[i][1] for i in ids])
        self.longest = max(len(pieces[i][0]) for i in normal)
        self.unknown_score = float(self.scores.min()) - 10
        self.unknown = next((i for i, p in enumerate(pieces) if p[2] == 2), 0)
        self.bytes = {int(p[0][3:5], 16): i for i, p in enumerate(pieces) if p[2] == 6}
        self.text = [bytes([int(p[3:5], 16)]) if kind == 6 else p.replace("▁", " ").encode() if kind in (1, 4) else " ⁇ ".encode() if kind == 2 else b""
                     for p, _, kind in pieces]
        # Words can be encoded on their own unless some piece goes on after a word's end.
        self.whole = any(re.search("[^▁]▁", pieces[i][0]) for i in normal)
        self._forget()

    def _forget(self) -> None:
        # Words met so far, by the order in which they came, and where their pieces lie among those of all words.
        self.places: dict[str, int] = {}
        self.starts, self.sizes, self.flat = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32)

    @classmethod
    def load(cls, path: str) -> Pieces:
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        return cls([(p.piece, p.score, p.type) for p in model.pieces], model.trainer_spec.model_type == 2)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text, which gets a leading space as SentencePiece adds it; none for null and empty texts."""
        if self.whole or len(self.places) > _WORDS:
            self._forget()
        places, found = self.places, []
        for text in texts:
            words = [] if not text else [" " + text] if self.whole else re.findall(r" +[^ ]*|[^ ]+", " " + text)
            found.append(np.fromiter((places.setdefault(w, len(places)) for w in words), np.int64, len(words)))
        words = list(islice(places, len(self.sizes), None))
        by_length: dict[int, list[int]] = {}
        for at, word in enumerate(words):
            by_length.setdefault(len(word), []).append(at)
        order, new_sizes, flat = [], [], []
        for length, same in by_length.items():
            step = max(1, _CELLS // length)
            for start in range(0, len(same), step):
                part = same[start : start + step]
                own_sizes, own = (self._merge if self.merged else self._search)([words[i] for i in part], length)
                order.append(part)
                new_sizes.append(own_sizes)
                flat.append(own)
        if words:
            new, place = np.concatenate(new_sizes), np.argsort(np.concatenate(order))
            self.starts = np.concatenate([self.starts, (len(self.flat) + np.cumsum(new) - new)[place]])
            self.sizes = np.concatenate([self.sizes, new[place]])
            self.flat = np.concatenate([self.flat, *flat])
        out = []
        for own in found:
            n = self.sizes[own]
            out.append(self.flat[np.repeat(self.starts[own] - np.cumsum(n) + n, n) + np.arange(n.sum())])
        return out

    def _search(self, words: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
        """How many pieces each word gets, and the pieces of all. The words have one length and take each step at once."""
        codes = _codes(words, length)
        count, width = len(words), min(self.longest, length)
        rows = np.arange(count)
        # Totals by position, behind as many places before the word as the longest piece has characters.
        best = np.full((width + length + 1, count), -np.inf)
        best[width] = 0
        back, piece = np.zeros((length + 1, count), np.int32), np.full((length + 1, count), -1, np.int32)
        step = max(1, _CELLS // (count * width))
        for first in range(1, length + 1, step):
            scores, ids = self._ending(codes, first, min(first + step, length + 1), width)
            for end, (score, own) in enumerate(zip(scores, ids, strict=True), first):
                totals = best[width + end - 1 : end - 1 : -1] + score
                size = totals.argmax(0)
                total, single = totals[size, rows], best[width + end - 1] + self.unknown_score
                better = total > single
                best[width + end], back[end] = np.where(better, total, single), np.where(better, end - 1 - size, end - 1)
                piece[end] = np.where(better, own[size, rows], -1)
        # Follow the back pointers of all words together, then turn them round.
        at, steps = np.full(count, length), []
        while (at > 0).any():
            live = at > 0
            steps.append(np.where(live, np.where(piece[at, rows] >= 0, piece[at, rows], -at - 1), np.iinfo(np.int32).min))
            at = np.where(live, back[at, rows], 0)
        path = np.array(steps[::-1], np.int64).T
        of, steps_at = np.nonzero(path > np.iinfo(np.int32).min)
        return self._spell(words, of, path[of, steps_at])

    def _merge(self, words: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
        """The same for BPE models. Words that still merge have equally many parts, so each step joins two parts in all of them."""
        if length >= _LONG:
            borders = [self._merge_long(word.replace("▁", "\0").replace(" ", "▁")) for word in words]
            found = [(np.full(len(b) - 1, at), np.array(b[:-1]), np.array(b[1:])) for at, b in enumerate(borders)]
        codes = _codes(words, length)
        # Hashes of each word's first characters; those of any part follow from two of them.
        sums, powers = np.zeros((length + 1, len(words)), np.uint64), np.multiply.accumulate(np.array([1] + [_BASE] * length, np.uint64))
        for at in range(length):
            sums[at + 1] = sums[at] * _BASE + codes[at] + np.uint64(1)

        def look_up(rows: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            key = mix(sums[end, rows] - sums[start, rows] * powers[end - start])
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            return at, self.keys[at] == key

        def score(rows: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
            at, known = look_up(rows, start, end)
            return np.where(known, self.scores[at], -np.inf)

        if length < _LONG:
            found, rows = [], np.arange(len(words))
            parts = np.tile(np.arange(length + 1), (len(words), 1))
            # Scores of neighbours' unions, with a place at each end that never merges.
            unions = np.full((len(words), length + 1), -np.inf)
            unions[:, 1:-1] = score(rows[:, None], parts[:, :-2], parts[:, 2:])
            while len(rows):
                at = unions.argmax(1)
                ended = unions[np.arange(len(rows)), at] == -np.inf
                if ended.any():
                    done = parts[ended]
                    found.append((np.repeat(rows[ended], done.shape[1] - 1), done[:, :-1].ravel(), done[:, 1:].ravel()))
                    rows, parts, unions, at = rows[~ended], parts[~ended], unions[~ended], at[~ended]
                if len(rows):
                    kept = np.arange(parts.shape[1]) != at[:, None]
                    parts, unions = parts[kept].reshape(len(rows), -1), unions[kept].reshape(len(rows), -1)
                    for border in (at - 1, at):  # the borders of the new part
                        inner = np.flatnonzero((border > 0) & (border < parts.shape[1] - 1))
                        b = border[inner]
                        unions[inner, b] = score(rows[inner], parts[inner, b - 1], parts[inner, b + 1])
        of, start, end = (np.concatenate(column) for column in zip(*found, strict=True))
        order = np.lexsort((start, of))
        of, start, end = of[order], start[order], end[order]
        at, known = look_up(of, start, end)
        return self._spell(words, of, np.where(known, self.ids[at], -start - 2))

    def _merge_long(self, word: str) -> list[int]:
        """Borders of a word's pieces, in time that grows with its length."""
        size, merged = len(word), self.merged
        after, before = [*range(1, size + 1), size], list(range(-1, size))
        heap = [(-merged[word[i : i + 2]], i, i + 2) for i in range(size - 1) if word[i : i + 2] in merged]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = after[start]
            if middle < 0 or middle >= end or after[middle] != end:
                continue  # one of the two parts has changed since
            after[start], after[middle], before[end] = end, -1, start
            for left, right in ((before[start], end), (start, after[end])):
                if left >= 0 and right - left > end - start and word[left:right] in merged:
                    heappush(heap, (-merged[word[left:right]], left, right))
        borders = [0]
        while borders[-1] < size:
            borders.append(after[borders[-1]])
        return borders

    def _spell(self, words: list[str], of: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Spell out characters without a piece, given as minus their position minus 2."""
        unknown = found < 0
        spelled = [self._spelled(words[word][-at - 2]) for word, at in zip(of[unknown].tolist(), found[unknown].tolist(), strict=True)]
        widths = np.ones(len(found), np.int64)
        widths[unknown] = [len(ids) for ids in spelled]
        pieces = np.repeat(found, widths).astype(np.int32)
        pieces[np.repeat(unknown, widths)] = [i for ids in spelled for i in ids]
        return np.bincount(of, widths, len(words)).astype(np.int64), pieces

    def _ending(self, codes: np.ndarray, first: int, after: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the pieces that end at each position from ``first`` on, by length; no piece scores minus infinity."""
        shape = (after - first, width, codes.shape[1])
        scores, ids = np.full(shape, -np.inf), np.zeros(shape, np.int32)
        value, power = np.zeros((after - first, codes.shape[1]), np.uint64), np.uint64(1)
        for size in range(1, width + 1):
            skipped = max(size - first, 0)  # positions with fewer characters before them
            if skipped >= after - first:
                break
            value[skipped:] += (codes[first + skipped - size : after - size] + np.uint64(1)) * power
            power = np.uint64(int(power) * int(_BASE) % (1 << 64))
            key = mix(value[skipped:])
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            scores[skipped:, size - 1] = np.where(self.keys[at] == key, self.scores[at], -np.inf)
            ids[skipped:, size - 1] = self.ids[at]
        return scores, ids

    def _spelled(self, char: str) -> list[int]:
        return [self.bytes[b] for b in char.encode("utf-8", "surrogatepass")] if self.bytes else [self.unknown]

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the leading space that encoding adds."""
        text = b"".join([self.text[i] for i in ids]).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def _codes(words: list[str], length: int) -> np.ndarray:
    """Characters of the words by position. A written-out word mark is not a space; it matches no piece and is spelled in bytes."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length)
    return np.where(codes == 0x2581, 0, np.where(codes == 32, 0x2581, codes)).astype(np.uint64).T


def _hash_of(piece: str) -> np.uint64:
    with np.errstate(over="ignore"):
        value, power = np.uint64(0), np.uint64(1)
        for char in reversed(piece):
            value, power = value + (np.uint64(ord(char)) + np.uint64(1)) * power, power * _BASE
        return mix(np.array([value]))[0]


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id, n_pieces, pieces`` and ``restored``, whether decoding gives the text back.

    Null and empty texts have no pieces. The vocabulary travels with the job; only Spark's driver reads the file.
    """
    pieces = Pieces.load(model_file)

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.iloc[start : start + 2000]
                texts = part["text"].tolist()
                ids = pieces.encode(texts)
                same = [pieces.decode(own) == (text or "") for own, text in zip(ids, texts, strict=True)]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "n_pieces": [len(i) for i in ids], "pieces": pd.Series(ids, dtype=object), "restored": same})

    return docs.select("doc_id", "text").mapInPandas(encoded, "doc_id long, n_pieces long, pieces array<int>, restored boolean")


def model_path() -> str:
    """The SentencePiece model in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Pieces of all documents."""
    return encode_documents(spark.read.parquet(f"{tables}/documents.parquet"), model_path())
