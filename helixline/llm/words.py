"""Encoding texts word by word, so that a tokenizer sees each distinct word only once per Python worker."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

CHARACTERS = 12_000_000  # of distinct words that a worker remembers before it starts afresh
BATCH = 4_000_000  # bytes of text whose ids are put together at once

# The ids of a list of words in one array, and how many each word has.
Encode = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


class WordIds:
    """The ids of texts under one or more tokenizers.

    Texts are cut at spaces, or at any white space for tokenizers that drop it, and the ids of their
    words, one after another, are those of the text. A text that matches ``whole`` counts as one word.
    """

    def __init__(self, *encoders: Encode, whole: str | None = None, white_space: bool = False):
        self.encoders, self.whole, self.white_space = encoders, whole, white_space
        self._forget()

    def _forget(self) -> None:
        # Words by the order in which they came, and per tokenizer where each word's ids start and how many it has.
        self.places: dict[str, int] = {}
        self.characters = 0
        self.known = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32)) for _ in self.encoders]

    def __call__(self, texts: pa.StringArray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per tokenizer, the ids of all ``texts`` (none null) in one array and how many each text has."""
        if self.characters > CHARACTERS:
            self._forget()
        whole = pc.match_substring_regex(texts, self.whole) if self.whole else pa.array(np.zeros(len(texts), bool))
        several, alone = texts.filter(pc.invert(whole)), whole.to_numpy(zero_copy_only=False)
        lists = pc.ascii_split_whitespace(several) if self.white_space else pc.split_pattern(several, " ")
        counts = np.ones(len(texts), np.int64)
        counts[~alone] = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        split = lists.flatten()
        words = pa.concat_arrays([split, texts.filter(whole)]).dictionary_encode()
        places, before = self.places, len(self.places)
        place = np.array([places.setdefault(word, len(places)) for word in words.dictionary.to_numpy(zero_copy_only=False)], np.int64)
        codes = place[words.indices.to_numpy()]
        own, of_whole = np.empty(len(codes), np.int64), np.repeat(alone, counts)
        own[~of_whole], own[of_whole] = codes[: len(split)], codes[len(split) :]
        fresh = list(places)[before:]
        self.characters += sum(map(len, fresh))
        upto, out = np.cumsum(counts), []
        for at, encode in enumerate(self.encoders):
            starts, sizes, flat = self.known[at]
            if fresh:
                new, n = encode(fresh)
                starts = np.concatenate([starts, len(flat) + np.cumsum(n) - n])
                sizes, flat = np.concatenate([sizes, n]), np.concatenate([flat, new.astype(np.int32)])
                self.known[at] = starts, sizes, flat
            n = sizes[own]
            ends = np.concatenate([[0], np.cumsum(n)])
            ids = flat[np.repeat(starts[own] - ends[:-1], n) + np.arange(ends[-1])]
            out.append((ids, ends[upto] - ends[upto - counts]))
        return out


def kept_in_worker(spark: SparkSession, build: Callable[[], Any]) -> Callable[[], Any]:
    """``build()`` for use in tasks, called once in each Python worker: its tasks share the result.

    Tasks that share a worker hold the same copy of a broadcast value, here a dictionary that starts empty.
    """
    memory = spark.sparkContext.broadcast({})

    def get() -> Any:
        if not memory.value:
            memory.value["kept"] = build()
        return memory.value["kept"]

    return get


def library_encoder(tokenizer, before: str = "") -> Encode:
    """Encode words, each after ``before``, by a tokenizer of the ``tokenizers`` library, without added special tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use the cores

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], []
        for start in range(0, len(words), 10_000):
            part = words[start : start + 10_000]
            # One call for all words; the library tells which of them each id belongs to.
            found = tokenizer.encode([before + word for word in part] if before else part, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(found.ids, np.int64))
            counts.append(np.bincount(np.array(found.word_ids, np.int64), minlength=len(part)))
        return np.concatenate(ids), np.concatenate(counts)

    return encode


def in_batches(texts: pa.StringArray, size: int = BATCH) -> Iterator[slice]:
    """Cut an array of texts into runs of about ``size`` bytes; a longer text is a run of its own."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(int(np.searchsorted(ends, before + size, "right")), start + 1)
        yield slice(start, stop)
        start = stop
