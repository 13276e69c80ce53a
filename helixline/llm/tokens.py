"""Token-id files: a corpus as compressed ids in document order.

A file row holds a run of whole documents: their ids and lengths, and their token ids in
blocks of the range coder (see ``coder``). Spark writes and commits the rows as Parquet, so
they can lie in any store it reaches and a lost executor leaves no partial file behind.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helixline.llm.coder import BLOCK, compress, expand
from helixline.llm.words import Encode, WordIds, in_batches, kept_in_worker, library_encoder
from helixline.session import work_path

RUN = 2 * BLOCK  # token ids in a row, beyond which it ends with the document
_START = "\x01"  # marks the first word of a text, the only one without a space before it
# Texts that can't be cut at each space: byte-level BPE joins a space with white space that follows it.
_RUNS = rf" [\x09-\x0d\x1c-\x20\x{{85}}\pZ]|(?s:.){_START}"
_ROW = pa.schema([("part", pa.int32()), ("run", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("n_tokens", pa.int64()), ("blocks", pa.list_(pa.binary()))])


def text_encoder(definition: str) -> WordIds:
    """Token ids of texts that start with the mark ``_START``, by a tokenizer of the ``tokenizers`` library.

    Each distinct word is encoded once if the tokenizer splits texts as byte-level BPE does by default; others get whole
    texts. A special token's own string in a text counts as that token.
    """
    from tokenizers import Tokenizer

    tokenizer, parts = Tokenizer.from_str(definition), json.loads(definition)
    splits = parts.get("pre_tokenizer") or {}
    by_word = splits.get("type") == "ByteLevel" and splits.get("use_regex", True) and not splits.get("add_prefix_space") and not parts.get("normalizer")
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    encode = library_encoder(tokenizer)
    if not by_word or any(" " in content for content in special):
        return WordIds(lambda texts: encode([text[1:] for text in texts]), whole=_START)
    return WordIds(_word_encoder(tokenizer, encode), whole="|".join([_RUNS, *map(re.escape, special)]))


def _word_encoder(tokenizer, encode: Encode) -> Encode:
    """Encode words as they are after a space, or without one if they start with ``_START``, by a byte-level BPE."""
    vocabulary = tokenizer.get_vocab()
    spaced = np.zeros(max(vocabulary.values()) + 1, bool)
    spaced[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True

    def after_spaces(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # One text of all words takes half the time; only the first id of each starts with a space.
        ids = np.array(tokenizer.encode_batch_fast([" " + " ".join(words)], add_special_tokens=False)[0].ids, np.int64)
        starts = np.flatnonzero(spaced[ids])
        return (ids, np.diff(starts, append=len(ids))) if len(starts) == len(words) else encode([" " + word for word in words])

    def every(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        first = np.array([word.startswith(_START) for word in words])
        others = [word for word in words if not word.startswith(_START)]
        found = [after_spaces(others[start : start + 10_000]) for start in range(0, len(others), 10_000)]
        counts = np.zeros(len(words), np.int64)
        counts[~first] = np.concatenate([counts[:0], *(n for _, n in found)])
        ids = np.concatenate([counts[:0], *(part for part, _ in found)])
        if first.any():
            places = np.cumsum(counts)[first]
            own, counts[first] = encode([word[1:] for word in words if word.startswith(_START)])
            ids = np.insert(ids, np.repeat(places, counts[first]), own)
        return ids, counts

    return every


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end: int) -> None:
    """Write the token ids of ``docs(doc_id, text)`` in ascending order of ``doc_id``.

    ``end`` follows each document; null texts count as empty. Rows without an id come first, equal
    ids are ordered by text. ``path`` must be new.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    known = kept_in_worker(docs.sparkSession, lambda: text_encoder(definition))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = known(), TaskContext.get().partitionId()
        run, names, sizes, size, at = [], [], [], 0, 0

        def done() -> pa.RecordBatch:
            ids = np.concatenate(run)
            blocks = compress(np.array_split(ids, -(-len(ids) // BLOCK)))
            return pa.RecordBatch.from_pylist([{"part": part, "run": at, "doc_ids": names, "sizes": sizes, "n_tokens": len(ids), "blocks": blocks}], _ROW)

        for batch in batches:
            doc_ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").fill_null("")
            for rows in in_batches(texts):
                ((ids, counts),) = encoder(pc.binary_join_element_wise(_START, texts[rows], ""))
                run.append(np.insert(ids, np.cumsum(counts), end).astype(np.uint32))
                names += doc_ids[rows]
                sizes += (counts + 1).tolist()
                size += len(run[-1])
                if size >= RUN:
                    yield done()
                    run, names, sizes, size, at = [], [], [], 0, at + 1
        if run:
            yield done()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", "text").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(coded, "part int, run int, doc_ids array<long>, sizes array<long>, n_tokens long, blocks array<binary>").write.parquet(path)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """What token files hold, per document: ``doc_id, start`` (ids before it), ``n_tokens, ids_crc32`` and, if asked for, ``ids``.

    The checksum is that of the ids as little-endian unsigned 32-bit integers. A damaged block fails the read.
    """
    rows = spark.read.parquet(path)
    # Two sums over lengths alone: within each writing task, then over the tasks.
    inside = Window.partitionBy("part").orderBy("run")
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    parts = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    starts = rows.select("part", "run", (F.sum("n_tokens").over(inside) - F.col("n_tokens")).alias("within")).join(parts, "part")
    starts = starts.select("part", "run", (F.col("before") + F.col("within")).alias("start"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, sizes = np.concatenate(expand(list(row.blocks))), np.array(row.sizes, np.int64)
                ends = np.cumsum(sizes)
                own = np.split(ids, ends[:-1])
                for start in range(0, len(own), 2000):
                    part = slice(start, start + 2000)
                    found = pd.DataFrame({
                        "doc_id": pd.array([None if i is None or i != i else int(i) for i in row.doc_ids[part]], "Int64"), "start": row.start + ends[part] - sizes[part],
                        "n_tokens": sizes[part], "ids_crc32": [zlib.crc32(i.tobytes()) for i in own[part]],
                    })
                    yield found.assign(ids=pd.Series([i.astype(np.int32) for i in own[part]], dtype=object)) if with_ids else found

    return rows.join(starts, ["part", "run"]).mapInPandas(documents, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids)


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files and report what the files hold."""
    path = work_path(spark, "llm", f"tokens-{uuid.uuid4().hex}")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(spark.read.parquet(f"{tables}/documents.parquet"), path, tokenizer, end=2)
    return read_tokens(spark, path, with_ids=False)
